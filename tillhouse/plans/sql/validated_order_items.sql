-- The validated order_items table after every batch: last valid line per key and batch; INSERT upserts, DELETE removes.
WITH labelled AS (
  SELECT *, CASE WHEN (order_item_id IS NULL OR trim(order_item_id, ' ') = '') THEN 'ORDER_ITEM_ID NULL' WHEN (order_id IS NULL OR trim(order_id, ' ') = '') THEN 'ORDER_ID NULL' WHEN (product_id IS NULL OR trim(product_id, ' ') = '') THEN 'PRODUCT_ID NULL' WHEN (CASE WHEN regexp_full_match(trim(quantity, ' '), '[+-]?\d+(\.\d+)?') THEN TRY_CAST(TRY_CAST(trim(quantity, ' ') AS DECIMAL(38,0)) AS BIGINT) END) IS NULL THEN 'INVALID QUANTITY' WHEN (CASE WHEN regexp_full_match(trim(quantity, ' '), '[+-]?\d+(\.\d+)?') THEN TRY_CAST(TRY_CAST(trim(quantity, ' ') AS DECIMAL(38,0)) AS BIGINT) END) <= 0 THEN 'NON-POSITIVE QUANTITY' ELSE 'VALID' END AS record_status FROM raw_order_items
), valid AS (
  SELECT trim(order_item_id, ' ') AS order_item_id, trim(order_id, ' ') AS order_id, trim(product_id, ' ') AS product_id, CASE WHEN regexp_full_match(trim(quantity, ' '), '[+-]?\d+(\.\d+)?') THEN TRY_CAST(TRY_CAST(trim(quantity, ' ') AS DECIMAL(38,0)) AS BIGINT) END AS quantity, _action, changed_at, file_name, file_row
  FROM labelled WHERE record_status = 'VALID'
), last_line AS (
  SELECT *, row_number() OVER (PARTITION BY order_item_id, changed_at ORDER BY file_name DESC, file_row DESC) AS rn FROM valid
), batches AS (
  SELECT *,
    coalesce(lag(_action = 'INSERT') OVER (PARTITION BY order_item_id ORDER BY changed_at), false) AS was_present,
    lead(changed_at) OVER (PARTITION BY order_item_id ORDER BY changed_at) AS next_change
  FROM last_line WHERE rn = 1
), stamped AS (
  SELECT *, max(CASE WHEN _action = 'INSERT' AND NOT was_present THEN changed_at END)
    OVER (PARTITION BY order_item_id ORDER BY changed_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS load_timestamp
  FROM batches
)
SELECT order_item_id, order_id, product_id, quantity, load_timestamp
FROM stamped
WHERE next_change IS NULL AND _action = 'INSERT'
