-- The last valid INSERT image of each trimmed order id by changed_at, file_name, file_row.
WITH valid AS (
  SELECT trim(order_id, ' ') AS order_id, trim(customer_id, ' ') AS customer_id, CASE WHEN regexp_full_match(trim(order_date, ' '), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(order_date, ' '), '%Y-%m-%d')::DATE WHEN regexp_full_match(trim(order_date, ' '), '\d{2}/\d{2}/\d{4}') THEN try_strptime(trim(order_date, ' '), '%m/%d/%Y')::DATE WHEN regexp_full_match(trim(order_date, ' '), '\d{2}-[A-Za-z]{3}-\d{4}') THEN try_strptime(trim(order_date, ' '), '%d-%b-%Y')::DATE END AS order_date, CASE WHEN regexp_full_match(trim(total_amount, ' '), '[+-]?\d+(\.\d+)?') THEN TRY_CAST(trim(total_amount, ' ') AS DECIMAL(10,2)) END AS total_amount, changed_at, file_name, file_row
  FROM (SELECT *, CASE WHEN (order_id IS NULL OR trim(order_id, ' ') = '') THEN 'ORDER_ID NULL' WHEN (customer_id IS NULL OR trim(customer_id, ' ') = '') THEN 'CUSTOMER_ID NULL' WHEN (CASE WHEN regexp_full_match(trim(order_date, ' '), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(order_date, ' '), '%Y-%m-%d')::DATE WHEN regexp_full_match(trim(order_date, ' '), '\d{2}/\d{2}/\d{4}') THEN try_strptime(trim(order_date, ' '), '%m/%d/%Y')::DATE WHEN regexp_full_match(trim(order_date, ' '), '\d{2}-[A-Za-z]{3}-\d{4}') THEN try_strptime(trim(order_date, ' '), '%d-%b-%Y')::DATE END) IS NULL THEN 'INVALID DATE' WHEN (CASE WHEN regexp_full_match(trim(total_amount, ' '), '[+-]?\d+(\.\d+)?') THEN TRY_CAST(trim(total_amount, ' ') AS DECIMAL(10,2)) END) IS NULL THEN 'INVALID AMOUNT' WHEN (CASE WHEN regexp_full_match(trim(total_amount, ' '), '[+-]?\d+(\.\d+)?') THEN TRY_CAST(trim(total_amount, ' ') AS DECIMAL(10,2)) END) < 0 THEN 'NEGATIVE AMOUNT' ELSE 'VALID' END AS st FROM raw_orders WHERE _action = 'INSERT')
  WHERE st = 'VALID'
)
SELECT order_id, customer_id, order_date, total_amount, changed_at
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, file_name DESC, file_row DESC) AS rn FROM valid)
WHERE rn = 1
