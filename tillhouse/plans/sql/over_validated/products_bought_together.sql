-- Pairs of products that share an order, and how much more often than chance.
WITH baskets AS (
  SELECT DISTINCT order_id, product_id FROM validated_order_items
), singles AS (
  SELECT product_id, count(*) AS n FROM baskets GROUP BY ALL
), pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets_both
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, baskets_both, sa.n AS baskets_a, sb.n AS baskets_b,
  baskets_both::DOUBLE * (SELECT count(DISTINCT order_id) FROM baskets) / (sa.n::DOUBLE * sb.n) AS lift
FROM pairs JOIN singles sa ON sa.product_id = product_a JOIN singles sb ON sb.product_id = product_b
