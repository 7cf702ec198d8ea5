-- Copies of each combination of raw values gained or lost since 2024-07-01, line by line.
WITH log AS (
  SELECT 'customers' AS entity, customer_id AS field1, name AS field2, city AS field3, signup_date AS field4, _action, changed_at, file_name, file_row FROM raw_customers
  UNION ALL
  SELECT 'products' AS entity, product_id AS field1, product_name AS field2, category AS field3, price AS field4, _action, changed_at, file_name, file_row FROM raw_products
  UNION ALL
  SELECT 'orders' AS entity, order_id AS field1, customer_id AS field2, order_date AS field3, total_amount AS field4, _action, changed_at, file_name, file_row FROM raw_orders
  UNION ALL
  SELECT 'order_items' AS entity, order_item_id AS field1, order_id AS field2, product_id AS field3, quantity AS field4, _action, changed_at, file_name, file_row FROM raw_order_items
  UNION ALL
  SELECT 'user_activity' AS entity, activity_id AS field1, customer_id AS field2, activity_type AS field3, activity_time AS field4, _action, changed_at, file_name, file_row FROM raw_user_activity
), copies AS (
  SELECT *,
    NOT EXISTS (FROM log d WHERE d._action = 'DELETE' AND d.entity = i.entity AND d.file_name = i.file_name AND d.file_row = i.file_row
                AND d.changed_at >= i.changed_at) AS stays,
    i.changed_at < TIMESTAMP '2024-07-01' AND NOT EXISTS (FROM log d WHERE d._action = 'DELETE' AND d.entity = i.entity AND d.file_name = i.file_name
                AND d.file_row = i.file_row AND d.changed_at >= i.changed_at AND d.changed_at < TIMESTAMP '2024-07-01') AS stood
  FROM log i WHERE _action = 'INSERT'
), sums AS (
  SELECT entity, field1, field2, field3, field4, count(*) FILTER (stays) - count(*) FILTER (stood) AS n
  FROM copies GROUP BY ALL
)
SELECT entity, field1, field2, field3, field4, CASE WHEN n > 0 THEN 'INSERT' ELSE 'DELETE' END AS _action, abs(n) AS copies
FROM sums WHERE n <> 0
