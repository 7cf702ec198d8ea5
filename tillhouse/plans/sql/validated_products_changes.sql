-- Net change rows of the validated products table per batch: INSERT for a new key, DELETE and INSERT flagged as an update for changed values, DELETE for a removal.
WITH labelled AS (
  SELECT *, CASE WHEN (product_id IS NULL OR trim(product_id, ' ') = '') THEN 'PRODUCT_ID NULL' WHEN (product_name IS NULL OR trim(product_name, ' ') = '') THEN 'PRODUCT_NAME NULL' WHEN (category IS NULL OR trim(category, ' ') = '') THEN 'CATEGORY NULL' WHEN (CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?\d+(\.\d+)?') THEN TRY_CAST(trim(price, ' ') AS DECIMAL(10,2)) END) IS NULL THEN 'INVALID PRICE' WHEN (CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?\d+(\.\d+)?') THEN TRY_CAST(trim(price, ' ') AS DECIMAL(10,2)) END) < 0 THEN 'NEGATIVE PRICE' ELSE 'VALID' END AS record_status FROM raw_products
), valid AS (
  SELECT trim(product_id, ' ') AS product_id, trim(product_name, ' ') AS product_name, array_to_string(list_transform(regexp_extract_all(trim(category, ' '), '[\p{L}\p{N}'']+|[^\p{L}\p{N}'']'), lambda w: upper(w[1]) || lower(w[2:])), '') AS category, CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?\d+(\.\d+)?') THEN TRY_CAST(trim(price, ' ') AS DECIMAL(10,2)) END AS price, _action, changed_at, file_name, file_row
  FROM labelled WHERE record_status = 'VALID'
), last_line AS (
  SELECT *, row_number() OVER (PARTITION BY product_id, changed_at ORDER BY file_name DESC, file_row DESC) AS rn FROM valid
), batches AS (
  SELECT *, coalesce(lag(_action = 'INSERT') OVER w, false) AS was_present, lag(product_name) OVER w AS old_product_name, lag(category) OVER w AS old_category, lag(price) OVER w AS old_price
  FROM last_line WHERE rn = 1
  WINDOW w AS (PARTITION BY product_id ORDER BY changed_at)
), stamped AS (
  SELECT *, max(CASE WHEN _action = 'INSERT' AND NOT was_present THEN changed_at END)
    OVER (PARTITION BY product_id ORDER BY changed_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS load_timestamp
  FROM batches
), kinds AS (
  SELECT *, lag(load_timestamp) OVER (PARTITION BY product_id ORDER BY changed_at) AS old_load_timestamp,
    CASE WHEN _action = 'INSERT' AND NOT was_present THEN 'fresh'
         WHEN _action = 'INSERT' AND was_present AND NOT (product_name IS NOT DISTINCT FROM old_product_name AND category IS NOT DISTINCT FROM old_category AND price IS NOT DISTINCT FROM old_price) THEN 'changed'
         WHEN _action = 'DELETE' AND was_present THEN 'removed' END AS kind
  FROM stamped
), change_rows AS (
  SELECT product_id, product_name, category, price, load_timestamp, 'INSERT' AS _action, false AS _is_update, changed_at FROM kinds WHERE kind = 'fresh'
  UNION ALL
  SELECT product_id, old_product_name AS product_name, old_category AS category, old_price AS price, old_load_timestamp AS load_timestamp, 'DELETE', true, changed_at FROM kinds WHERE kind = 'changed'
  UNION ALL
  SELECT product_id, product_name, category, price, load_timestamp, 'INSERT', true, changed_at FROM kinds WHERE kind = 'changed'
  UNION ALL
  SELECT product_id, old_product_name AS product_name, old_category AS category, old_price AS price, old_load_timestamp AS load_timestamp, 'DELETE', false, changed_at FROM kinds WHERE kind = 'removed'
)
SELECT * FROM change_rows
