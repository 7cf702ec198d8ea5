-- Keys 1..n for the final validated product ids in code-point order of the id text.
WITH final AS (
WITH labelled AS (
  SELECT *, CASE WHEN (product_id IS NULL OR trim(product_id, ' ') = '') THEN 'PRODUCT_ID NULL' WHEN (product_name IS NULL OR trim(product_name, ' ') = '') THEN 'PRODUCT_NAME NULL' WHEN (category IS NULL OR trim(category, ' ') = '') THEN 'CATEGORY NULL' WHEN (CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?\d+(\.\d+)?') THEN TRY_CAST(trim(price, ' ') AS DECIMAL(10,2)) END) IS NULL THEN 'INVALID PRICE' WHEN (CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?\d+(\.\d+)?') THEN TRY_CAST(trim(price, ' ') AS DECIMAL(10,2)) END) < 0 THEN 'NEGATIVE PRICE' ELSE 'VALID' END AS record_status FROM raw_products
), valid AS (
  SELECT trim(product_id, ' ') AS product_id, trim(product_name, ' ') AS product_name, array_to_string(list_transform(regexp_extract_all(trim(category, ' '), '[\p{L}\p{N}'']+|[^\p{L}\p{N}'']'), lambda w: upper(w[1]) || lower(w[2:])), '') AS category, CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?\d+(\.\d+)?') THEN TRY_CAST(trim(price, ' ') AS DECIMAL(10,2)) END AS price, _action, changed_at, file_name, file_row
  FROM labelled WHERE record_status = 'VALID'
), last_line AS (
  SELECT *, row_number() OVER (PARTITION BY product_id, changed_at ORDER BY file_name DESC, file_row DESC) AS rn FROM valid
), batches AS (
  SELECT *,
    coalesce(lag(_action = 'INSERT') OVER (PARTITION BY product_id ORDER BY changed_at), false) AS was_present,
    lead(changed_at) OVER (PARTITION BY product_id ORDER BY changed_at) AS next_change
  FROM last_line WHERE rn = 1
), stamped AS (
  SELECT *, max(CASE WHEN _action = 'INSERT' AND NOT was_present THEN changed_at END)
    OVER (PARTITION BY product_id ORDER BY changed_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS load_timestamp
  FROM batches
)
SELECT product_id, product_name, category, price, load_timestamp
FROM stamped
WHERE next_change IS NULL AND _action = 'INSERT'
)
SELECT product_id, row_number() OVER (ORDER BY product_id) AS product_key FROM final
