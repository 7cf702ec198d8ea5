-- Rejected INSERT rows of raw_order_items with their load time and the first failing rule.
SELECT order_item_id, order_id, product_id, quantity, changed_at AS load_timestamp, error_message
FROM (SELECT *, CASE WHEN (order_item_id IS NULL OR trim(order_item_id, ' ') = '') THEN 'ORDER_ITEM_ID NULL' WHEN (order_id IS NULL OR trim(order_id, ' ') = '') THEN 'ORDER_ID NULL' WHEN (product_id IS NULL OR trim(product_id, ' ') = '') THEN 'PRODUCT_ID NULL' WHEN (CASE WHEN regexp_full_match(trim(quantity, ' '), '[+-]?\d+(\.\d+)?') THEN TRY_CAST(TRY_CAST(trim(quantity, ' ') AS DECIMAL(38,0)) AS BIGINT) END) IS NULL THEN 'INVALID QUANTITY' WHEN (CASE WHEN regexp_full_match(trim(quantity, ' '), '[+-]?\d+(\.\d+)?') THEN TRY_CAST(TRY_CAST(trim(quantity, ' ') AS DECIMAL(38,0)) AS BIGINT) END) <= 0 THEN 'NON-POSITIVE QUANTITY' ELSE 'VALID' END AS error_message FROM raw_order_items WHERE _action = 'INSERT')
WHERE error_message <> 'VALID'
