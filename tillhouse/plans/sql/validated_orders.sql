-- The validated orders table after every batch: last valid line per key and batch; INSERT upserts, DELETE removes.
WITH labelled AS (
  SELECT *, CASE WHEN (order_id IS NULL OR trim(order_id, ' ') = '') THEN 'ORDER_ID NULL' WHEN (customer_id IS NULL OR trim(customer_id, ' ') = '') THEN 'CUSTOMER_ID NULL' WHEN (CASE WHEN regexp_full_match(trim(order_date, ' '), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(order_date, ' '), '%Y-%m-%d')::DATE WHEN regexp_full_match(trim(order_date, ' '), '\d{2}/\d{2}/\d{4}') THEN try_strptime(trim(order_date, ' '), '%m/%d/%Y')::DATE WHEN regexp_full_match(trim(order_date, ' '), '\d{2}-[A-Za-z]{3}-\d{4}') THEN try_strptime(trim(order_date, ' '), '%d-%b-%Y')::DATE END) IS NULL THEN 'INVALID DATE' WHEN (CASE WHEN regexp_full_match(trim(total_amount, ' '), '[+-]?\d+(\.\d+)?') THEN TRY_CAST(trim(total_amount, ' ') AS DECIMAL(10,2)) END) IS NULL THEN 'INVALID AMOUNT' WHEN (CASE WHEN regexp_full_match(trim(total_amount, ' '), '[+-]?\d+(\.\d+)?') THEN TRY_CAST(trim(total_amount, ' ') AS DECIMAL(10,2)) END) < 0 THEN 'NEGATIVE AMOUNT' ELSE 'VALID' END AS record_status FROM raw_orders
), valid AS (
  SELECT trim(order_id, ' ') AS order_id, trim(customer_id, ' ') AS customer_id, CASE WHEN regexp_full_match(trim(order_date, ' '), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(order_date, ' '), '%Y-%m-%d')::DATE WHEN regexp_full_match(trim(order_date, ' '), '\d{2}/\d{2}/\d{4}') THEN try_strptime(trim(order_date, ' '), '%m/%d/%Y')::DATE WHEN regexp_full_match(trim(order_date, ' '), '\d{2}-[A-Za-z]{3}-\d{4}') THEN try_strptime(trim(order_date, ' '), '%d-%b-%Y')::DATE END AS order_date, CASE WHEN regexp_full_match(trim(total_amount, ' '), '[+-]?\d+(\.\d+)?') THEN TRY_CAST(trim(total_amount, ' ') AS DECIMAL(10,2)) END AS total_amount, _action, changed_at, file_name, file_row
  FROM labelled WHERE record_status = 'VALID'
), last_line AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, changed_at ORDER BY file_name DESC, file_row DESC) AS rn FROM valid
), batches AS (
  SELECT *,
    coalesce(lag(_action = 'INSERT') OVER (PARTITION BY order_id ORDER BY changed_at), false) AS was_present,
    lead(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at) AS next_change
  FROM last_line WHERE rn = 1
), stamped AS (
  SELECT *, max(CASE WHEN _action = 'INSERT' AND NOT was_present THEN changed_at END)
    OVER (PARTITION BY order_id ORDER BY changed_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS load_timestamp
  FROM batches
)
SELECT order_id, customer_id, order_date, total_amount, load_timestamp
FROM stamped
WHERE next_change IS NULL AND _action = 'INSERT'
