-- Each distinct raw price or order amount text and its value rounded half away from zero to two places.
WITH texts AS (
  SELECT price AS raw_value FROM raw_products
  UNION
  SELECT total_amount FROM raw_orders
)
SELECT raw_value, CASE WHEN regexp_full_match(trim(raw_value, ' '), '[+-]?\d+(\.\d+)?') THEN TRY_CAST(trim(raw_value, ' ') AS DECIMAL(10,2)) END AS parsed
FROM texts
WHERE raw_value IS NOT NULL
