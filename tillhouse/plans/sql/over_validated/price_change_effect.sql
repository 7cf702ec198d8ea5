-- Sales of a product in the 28 days before each price change and in the 28 days from it.
WITH changes AS (
  SELECT o.product_id, o.changed_at, o.price AS old_price, n.price AS new_price
  FROM validated_products_changes o JOIN validated_products_changes n
    ON o.product_id = n.product_id AND o.changed_at = n.changed_at AND o._action = 'DELETE' AND n._action = 'INSERT'
  WHERE o._is_update AND n._is_update AND o.price <> n.price
), sales AS (
  SELECT i.product_id, i.order_id, i.quantity, o.order_date
  FROM validated_order_items i JOIN validated_orders o ON i.order_id = o.order_id
), effects AS (
  SELECT c.product_id, c.changed_at, c.old_price, c.new_price,
    coalesce(sum(quantity) FILTER (order_date < c.changed_at::DATE), 0)::DECIMAL(38,0) AS units_before,
    coalesce(sum(quantity) FILTER (order_date >= c.changed_at::DATE), 0)::DECIMAL(38,0) AS units_after,
    count(DISTINCT order_id) FILTER (order_date < c.changed_at::DATE) AS orders_before,
    count(DISTINCT order_id) FILTER (order_date >= c.changed_at::DATE) AS orders_after
  FROM changes c LEFT JOIN sales s
    ON s.product_id = c.product_id AND s.order_date BETWEEN c.changed_at::DATE - 28 AND c.changed_at::DATE + 27
  GROUP BY ALL
)
SELECT *, CASE WHEN units_before <> 0
  THEN (units_after::DOUBLE - units_before::DOUBLE) / units_before::DOUBLE * 100 END AS units_change_pct
FROM effects
