-- Net change rows of the validated order_items table per batch: INSERT for a new key, DELETE and INSERT flagged as an update for changed values, DELETE for a removal.
WITH labelled AS (
  SELECT *, CASE WHEN (order_item_id IS NULL OR trim(order_item_id, ' ') = '') THEN 'ORDER_ITEM_ID NULL' WHEN (order_id IS NULL OR trim(order_id, ' ') = '') THEN 'ORDER_ID NULL' WHEN (product_id IS NULL OR trim(product_id, ' ') = '') THEN 'PRODUCT_ID NULL' WHEN (CASE WHEN regexp_full_match(trim(quantity, ' '), '[+-]?\d+(\.\d+)?') THEN TRY_CAST(TRY_CAST(trim(quantity, ' ') AS DECIMAL(38,0)) AS BIGINT) END) IS NULL THEN 'INVALID QUANTITY' WHEN (CASE WHEN regexp_full_match(trim(quantity, ' '), '[+-]?\d+(\.\d+)?') THEN TRY_CAST(TRY_CAST(trim(quantity, ' ') AS DECIMAL(38,0)) AS BIGINT) END) <= 0 THEN 'NON-POSITIVE QUANTITY' ELSE 'VALID' END AS record_status FROM raw_order_items
), valid AS (
  SELECT trim(order_item_id, ' ') AS order_item_id, trim(order_id, ' ') AS order_id, trim(product_id, ' ') AS product_id, CASE WHEN regexp_full_match(trim(quantity, ' '), '[+-]?\d+(\.\d+)?') THEN TRY_CAST(TRY_CAST(trim(quantity, ' ') AS DECIMAL(38,0)) AS BIGINT) END AS quantity, _action, changed_at, file_name, file_row
  FROM labelled WHERE record_status = 'VALID'
), last_line AS (
  SELECT *, row_number() OVER (PARTITION BY order_item_id, changed_at ORDER BY file_name DESC, file_row DESC) AS rn FROM valid
), batches AS (
  SELECT *, coalesce(lag(_action = 'INSERT') OVER w, false) AS was_present, lag(order_id) OVER w AS old_order_id, lag(product_id) OVER w AS old_product_id, lag(quantity) OVER w AS old_quantity
  FROM last_line WHERE rn = 1
  WINDOW w AS (PARTITION BY order_item_id ORDER BY changed_at)
), stamped AS (
  SELECT *, max(CASE WHEN _action = 'INSERT' AND NOT was_present THEN changed_at END)
    OVER (PARTITION BY order_item_id ORDER BY changed_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS load_timestamp
  FROM batches
), kinds AS (
  SELECT *, lag(load_timestamp) OVER (PARTITION BY order_item_id ORDER BY changed_at) AS old_load_timestamp,
    CASE WHEN _action = 'INSERT' AND NOT was_present THEN 'fresh'
         WHEN _action = 'INSERT' AND was_present AND NOT (order_id IS NOT DISTINCT FROM old_order_id AND product_id IS NOT DISTINCT FROM old_product_id AND quantity IS NOT DISTINCT FROM old_quantity) THEN 'changed'
         WHEN _action = 'DELETE' AND was_present THEN 'removed' END AS kind
  FROM stamped
), change_rows AS (
  SELECT order_item_id, order_id, product_id, quantity, load_timestamp, 'INSERT' AS _action, false AS _is_update, changed_at FROM kinds WHERE kind = 'fresh'
  UNION ALL
  SELECT order_item_id, old_order_id AS order_id, old_product_id AS product_id, old_quantity AS quantity, old_load_timestamp AS load_timestamp, 'DELETE', true, changed_at FROM kinds WHERE kind = 'changed'
  UNION ALL
  SELECT order_item_id, order_id, product_id, quantity, load_timestamp, 'INSERT', true, changed_at FROM kinds WHERE kind = 'changed'
  UNION ALL
  SELECT order_item_id, old_order_id AS order_id, old_product_id AS product_id, old_quantity AS quantity, old_load_timestamp AS load_timestamp, 'DELETE', false, changed_at FROM kinds WHERE kind = 'removed'
)
SELECT * FROM change_rows
