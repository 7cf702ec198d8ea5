-- Rejected INSERT rows of raw_products with their load time and the first failing rule.
SELECT product_id, product_name, category, price, changed_at AS load_timestamp, error_message
FROM (SELECT *, CASE WHEN (product_id IS NULL OR trim(product_id, ' ') = '') THEN 'PRODUCT_ID NULL' WHEN (product_name IS NULL OR trim(product_name, ' ') = '') THEN 'PRODUCT_NAME NULL' WHEN (category IS NULL OR trim(category, ' ') = '') THEN 'CATEGORY NULL' WHEN (CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?\d+(\.\d+)?') THEN TRY_CAST(trim(price, ' ') AS DECIMAL(10,2)) END) IS NULL THEN 'INVALID PRICE' WHEN (CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?\d+(\.\d+)?') THEN TRY_CAST(trim(price, ' ') AS DECIMAL(10,2)) END) < 0 THEN 'NEGATIVE PRICE' ELSE 'VALID' END AS error_message FROM raw_products WHERE _action = 'INSERT')
WHERE error_message <> 'VALID'
