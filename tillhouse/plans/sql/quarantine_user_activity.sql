-- Rejected INSERT rows of raw_user_activity with their load time and the first failing rule.
SELECT activity_id, customer_id, activity_type, activity_time, changed_at AS load_timestamp, error_message
FROM (SELECT *, CASE WHEN (activity_id IS NULL OR trim(activity_id, ' ') = '') THEN 'ACTIVITY_ID NULL' WHEN (customer_id IS NULL OR trim(customer_id, ' ') = '') THEN 'CUSTOMER_ID NULL' WHEN (activity_type IS NULL OR trim(activity_type, ' ') = '') THEN 'ACTIVITY_TYPE NULL' WHEN (CASE WHEN regexp_full_match(trim(activity_time, ' '), '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?') AND (length(trim(activity_time, ' ')) = 10 OR (CAST(substr(trim(activity_time, ' '), 12, 2) AS INTEGER) <= 23 AND CAST(substr(trim(activity_time, ' '), 15, 2) AS INTEGER) <= 59 AND (length(trim(activity_time, ' ')) = 16 OR CAST(substr(trim(activity_time, ' '), 18, 2) AS INTEGER) <= 59))) THEN TRY_CAST(replace(trim(activity_time, ' '), 'T', ' ') AS TIMESTAMP) END) IS NULL THEN 'INVALID TIMESTAMP' ELSE 'VALID' END AS error_message FROM raw_user_activity WHERE _action = 'INSERT')
WHERE error_message <> 'VALID'
