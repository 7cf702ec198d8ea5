-- The validated user_activity table after every batch: last valid line per key and batch; INSERT upserts, DELETE removes.
WITH labelled AS (
  SELECT *, CASE WHEN (activity_id IS NULL OR trim(activity_id, ' ') = '') THEN 'ACTIVITY_ID NULL' WHEN (customer_id IS NULL OR trim(customer_id, ' ') = '') THEN 'CUSTOMER_ID NULL' WHEN (activity_type IS NULL OR trim(activity_type, ' ') = '') THEN 'ACTIVITY_TYPE NULL' WHEN (CASE WHEN regexp_full_match(trim(activity_time, ' '), '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?') AND (length(trim(activity_time, ' ')) = 10 OR (CAST(substr(trim(activity_time, ' '), 12, 2) AS INTEGER) <= 23 AND CAST(substr(trim(activity_time, ' '), 15, 2) AS INTEGER) <= 59 AND (length(trim(activity_time, ' ')) = 16 OR CAST(substr(trim(activity_time, ' '), 18, 2) AS INTEGER) <= 59))) THEN TRY_CAST(replace(trim(activity_time, ' '), 'T', ' ') AS TIMESTAMP) END) IS NULL THEN 'INVALID TIMESTAMP' ELSE 'VALID' END AS record_status FROM raw_user_activity
), valid AS (
  SELECT trim(activity_id, ' ') AS activity_id, trim(customer_id, ' ') AS customer_id, lower(trim(activity_type, ' ')) AS activity_type, CASE WHEN regexp_full_match(trim(activity_time, ' '), '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?') AND (length(trim(activity_time, ' ')) = 10 OR (CAST(substr(trim(activity_time, ' '), 12, 2) AS INTEGER) <= 23 AND CAST(substr(trim(activity_time, ' '), 15, 2) AS INTEGER) <= 59 AND (length(trim(activity_time, ' ')) = 16 OR CAST(substr(trim(activity_time, ' '), 18, 2) AS INTEGER) <= 59))) THEN TRY_CAST(replace(trim(activity_time, ' '), 'T', ' ') AS TIMESTAMP) END AS activity_time, _action, changed_at, file_name, file_row
  FROM labelled WHERE record_status = 'VALID'
), last_line AS (
  SELECT *, row_number() OVER (PARTITION BY activity_id, changed_at ORDER BY file_name DESC, file_row DESC) AS rn FROM valid
), batches AS (
  SELECT *,
    coalesce(lag(_action = 'INSERT') OVER (PARTITION BY activity_id ORDER BY changed_at), false) AS was_present,
    lead(changed_at) OVER (PARTITION BY activity_id ORDER BY changed_at) AS next_change
  FROM last_line WHERE rn = 1
), stamped AS (
  SELECT *, max(CASE WHEN _action = 'INSERT' AND NOT was_present THEN changed_at END)
    OVER (PARTITION BY activity_id ORDER BY changed_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS load_timestamp
  FROM batches
)
SELECT activity_id, customer_id, activity_type, activity_time, load_timestamp
FROM stamped
WHERE next_change IS NULL AND _action = 'INSERT'
