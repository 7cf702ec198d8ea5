-- Per landed file: lines loaded, valid, rejected, later removed and distinct lines.
SELECT file_name, 'customers' AS entity,
  min(CASE WHEN _action = 'INSERT' THEN changed_at END) AS changed_at,
  count(*) FILTER (WHERE _action = 'INSERT') AS loaded_rows,
  count(*) FILTER (WHERE _action = 'INSERT' AND st = 'VALID') AS valid_rows,
  count(*) FILTER (WHERE _action = 'INSERT' AND st <> 'VALID') AS rejected_rows,
  count(*) FILTER (WHERE _action = 'DELETE') AS removed_rows,
  count(DISTINCT CASE WHEN _action = 'INSERT' THEN file_row END) AS distinct_lines
FROM (SELECT *, CASE WHEN (customer_id IS NULL OR trim(customer_id, ' ') = '') THEN 'CUSTOMER_ID NULL' WHEN (name IS NULL OR trim(name, ' ') = '') THEN 'NAME NULL' WHEN (CASE WHEN regexp_full_match(trim(signup_date, ' '), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(signup_date, ' '), '%Y-%m-%d')::DATE WHEN regexp_full_match(trim(signup_date, ' '), '\d{2}/\d{2}/\d{4}') THEN try_strptime(trim(signup_date, ' '), '%m/%d/%Y')::DATE WHEN regexp_full_match(trim(signup_date, ' '), '\d{2}-[A-Za-z]{3}-\d{4}') THEN try_strptime(trim(signup_date, ' '), '%d-%b-%Y')::DATE END) IS NULL THEN 'INVALID DATE' ELSE 'VALID' END AS st FROM raw_customers)
GROUP BY file_name
UNION ALL
SELECT file_name, 'products' AS entity,
  min(CASE WHEN _action = 'INSERT' THEN changed_at END) AS changed_at,
  count(*) FILTER (WHERE _action = 'INSERT') AS loaded_rows,
  count(*) FILTER (WHERE _action = 'INSERT' AND st = 'VALID') AS valid_rows,
  count(*) FILTER (WHERE _action = 'INSERT' AND st <> 'VALID') AS rejected_rows,
  count(*) FILTER (WHERE _action = 'DELETE') AS removed_rows,
  count(DISTINCT CASE WHEN _action = 'INSERT' THEN file_row END) AS distinct_lines
FROM (SELECT *, CASE WHEN (product_id IS NULL OR trim(product_id, ' ') = '') THEN 'PRODUCT_ID NULL' WHEN (product_name IS NULL OR trim(product_name, ' ') = '') THEN 'PRODUCT_NAME NULL' WHEN (category IS NULL OR trim(category, ' ') = '') THEN 'CATEGORY NULL' WHEN (CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?\d+(\.\d+)?') THEN TRY_CAST(trim(price, ' ') AS DECIMAL(10,2)) END) IS NULL THEN 'INVALID PRICE' WHEN (CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?\d+(\.\d+)?') THEN TRY_CAST(trim(price, ' ') AS DECIMAL(10,2)) END) < 0 THEN 'NEGATIVE PRICE' ELSE 'VALID' END AS st FROM raw_products)
GROUP BY file_name
UNION ALL
SELECT file_name, 'orders' AS entity,
  min(CASE WHEN _action = 'INSERT' THEN changed_at END) AS changed_at,
  count(*) FILTER (WHERE _action = 'INSERT') AS loaded_rows,
  count(*) FILTER (WHERE _action = 'INSERT' AND st = 'VALID') AS valid_rows,
  count(*) FILTER (WHERE _action = 'INSERT' AND st <> 'VALID') AS rejected_rows,
  count(*) FILTER (WHERE _action = 'DELETE') AS removed_rows,
  count(DISTINCT CASE WHEN _action = 'INSERT' THEN file_row END) AS distinct_lines
FROM (SELECT *, CASE WHEN (order_id IS NULL OR trim(order_id, ' ') = '') THEN 'ORDER_ID NULL' WHEN (customer_id IS NULL OR trim(customer_id, ' ') = '') THEN 'CUSTOMER_ID NULL' WHEN (CASE WHEN regexp_full_match(trim(order_date, ' '), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(order_date, ' '), '%Y-%m-%d')::DATE WHEN regexp_full_match(trim(order_date, ' '), '\d{2}/\d{2}/\d{4}') THEN try_strptime(trim(order_date, ' '), '%m/%d/%Y')::DATE WHEN regexp_full_match(trim(order_date, ' '), '\d{2}-[A-Za-z]{3}-\d{4}') THEN try_strptime(trim(order_date, ' '), '%d-%b-%Y')::DATE END) IS NULL THEN 'INVALID DATE' WHEN (CASE WHEN regexp_full_match(trim(total_amount, ' '), '[+-]?\d+(\.\d+)?') THEN TRY_CAST(trim(total_amount, ' ') AS DECIMAL(10,2)) END) IS NULL THEN 'INVALID AMOUNT' WHEN (CASE WHEN regexp_full_match(trim(total_amount, ' '), '[+-]?\d+(\.\d+)?') THEN TRY_CAST(trim(total_amount, ' ') AS DECIMAL(10,2)) END) < 0 THEN 'NEGATIVE AMOUNT' ELSE 'VALID' END AS st FROM raw_orders)
GROUP BY file_name
UNION ALL
SELECT file_name, 'order_items' AS entity,
  min(CASE WHEN _action = 'INSERT' THEN changed_at END) AS changed_at,
  count(*) FILTER (WHERE _action = 'INSERT') AS loaded_rows,
  count(*) FILTER (WHERE _action = 'INSERT' AND st = 'VALID') AS valid_rows,
  count(*) FILTER (WHERE _action = 'INSERT' AND st <> 'VALID') AS rejected_rows,
  count(*) FILTER (WHERE _action = 'DELETE') AS removed_rows,
  count(DISTINCT CASE WHEN _action = 'INSERT' THEN file_row END) AS distinct_lines
FROM (SELECT *, CASE WHEN (order_item_id IS NULL OR trim(order_item_id, ' ') = '') THEN 'ORDER_ITEM_ID NULL' WHEN (order_id IS NULL OR trim(order_id, ' ') = '') THEN 'ORDER_ID NULL' WHEN (product_id IS NULL OR trim(product_id, ' ') = '') THEN 'PRODUCT_ID NULL' WHEN (CASE WHEN regexp_full_match(trim(quantity, ' '), '[+-]?\d+(\.\d+)?') THEN TRY_CAST(TRY_CAST(trim(quantity, ' ') AS DECIMAL(38,0)) AS BIGINT) END) IS NULL THEN 'INVALID QUANTITY' WHEN (CASE WHEN regexp_full_match(trim(quantity, ' '), '[+-]?\d+(\.\d+)?') THEN TRY_CAST(TRY_CAST(trim(quantity, ' ') AS DECIMAL(38,0)) AS BIGINT) END) <= 0 THEN 'NON-POSITIVE QUANTITY' ELSE 'VALID' END AS st FROM raw_order_items)
GROUP BY file_name
UNION ALL
SELECT file_name, 'user_activity' AS entity,
  min(CASE WHEN _action = 'INSERT' THEN changed_at END) AS changed_at,
  count(*) FILTER (WHERE _action = 'INSERT') AS loaded_rows,
  count(*) FILTER (WHERE _action = 'INSERT' AND st = 'VALID') AS valid_rows,
  count(*) FILTER (WHERE _action = 'INSERT' AND st <> 'VALID') AS rejected_rows,
  count(*) FILTER (WHERE _action = 'DELETE') AS removed_rows,
  count(DISTINCT CASE WHEN _action = 'INSERT' THEN file_row END) AS distinct_lines
FROM (SELECT *, CASE WHEN (activity_id IS NULL OR trim(activity_id, ' ') = '') THEN 'ACTIVITY_ID NULL' WHEN (customer_id IS NULL OR trim(customer_id, ' ') = '') THEN 'CUSTOMER_ID NULL' WHEN (activity_type IS NULL OR trim(activity_type, ' ') = '') THEN 'ACTIVITY_TYPE NULL' WHEN (CASE WHEN regexp_full_match(trim(activity_time, ' '), '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?') AND (length(trim(activity_time, ' ')) = 10 OR (CAST(substr(trim(activity_time, ' '), 12, 2) AS INTEGER) <= 23 AND CAST(substr(trim(activity_time, ' '), 15, 2) AS INTEGER) <= 59 AND (length(trim(activity_time, ' ')) = 16 OR CAST(substr(trim(activity_time, ' '), 18, 2) AS INTEGER) <= 59))) THEN TRY_CAST(replace(trim(activity_time, ' '), 'T', ' ') AS TIMESTAMP) END) IS NULL THEN 'INVALID TIMESTAMP' ELSE 'VALID' END AS st FROM raw_user_activity)
GROUP BY file_name
