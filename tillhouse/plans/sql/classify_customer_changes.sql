-- Each validated customer change as INSERT, UPDATE (new image of an update), SKIP (old image) or DELETE.
WITH labelled AS (
  SELECT *, CASE WHEN (customer_id IS NULL OR trim(customer_id, ' ') = '') THEN 'CUSTOMER_ID NULL' WHEN (name IS NULL OR trim(name, ' ') = '') THEN 'NAME NULL' WHEN (CASE WHEN regexp_full_match(trim(signup_date, ' '), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(signup_date, ' '), '%Y-%m-%d')::DATE WHEN regexp_full_match(trim(signup_date, ' '), '\d{2}/\d{2}/\d{4}') THEN try_strptime(trim(signup_date, ' '), '%m/%d/%Y')::DATE WHEN regexp_full_match(trim(signup_date, ' '), '\d{2}-[A-Za-z]{3}-\d{4}') THEN try_strptime(trim(signup_date, ' '), '%d-%b-%Y')::DATE END) IS NULL THEN 'INVALID DATE' ELSE 'VALID' END AS record_status FROM raw_customers
), valid AS (
  SELECT trim(customer_id, ' ') AS customer_id, array_to_string(list_transform(regexp_extract_all(trim(name, ' '), '[\p{L}\p{N}'']+|[^\p{L}\p{N}'']'), lambda w: upper(w[1]) || lower(w[2:])), '') AS name, array_to_string(list_transform(regexp_extract_all(trim(city, ' '), '[\p{L}\p{N}'']+|[^\p{L}\p{N}'']'), lambda w: upper(w[1]) || lower(w[2:])), '') AS city, CASE WHEN regexp_full_match(trim(signup_date, ' '), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(signup_date, ' '), '%Y-%m-%d')::DATE WHEN regexp_full_match(trim(signup_date, ' '), '\d{2}/\d{2}/\d{4}') THEN try_strptime(trim(signup_date, ' '), '%m/%d/%Y')::DATE WHEN regexp_full_match(trim(signup_date, ' '), '\d{2}-[A-Za-z]{3}-\d{4}') THEN try_strptime(trim(signup_date, ' '), '%d-%b-%Y')::DATE END AS signup_date, _action, changed_at, file_name, file_row
  FROM labelled WHERE record_status = 'VALID'
), last_line AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY file_name DESC, file_row DESC) AS rn FROM valid
), batches AS (
  SELECT *, coalesce(lag(_action = 'INSERT') OVER w, false) AS was_present, lag(name) OVER w AS old_name, lag(city) OVER w AS old_city, lag(signup_date) OVER w AS old_signup_date
  FROM last_line WHERE rn = 1
  WINDOW w AS (PARTITION BY customer_id ORDER BY changed_at)
), stamped AS (
  SELECT *, max(CASE WHEN _action = 'INSERT' AND NOT was_present THEN changed_at END)
    OVER (PARTITION BY customer_id ORDER BY changed_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS load_timestamp
  FROM batches
), kinds AS (
  SELECT *, lag(load_timestamp) OVER (PARTITION BY customer_id ORDER BY changed_at) AS old_load_timestamp,
    CASE WHEN _action = 'INSERT' AND NOT was_present THEN 'fresh'
         WHEN _action = 'INSERT' AND was_present AND NOT (name IS NOT DISTINCT FROM old_name AND city IS NOT DISTINCT FROM old_city AND signup_date IS NOT DISTINCT FROM old_signup_date) THEN 'changed'
         WHEN _action = 'DELETE' AND was_present THEN 'removed' END AS kind
  FROM stamped
), change_rows AS (
  SELECT customer_id, name, city, signup_date, load_timestamp, 'INSERT' AS _action, false AS _is_update, changed_at FROM kinds WHERE kind = 'fresh'
  UNION ALL
  SELECT customer_id, old_name AS name, old_city AS city, old_signup_date AS signup_date, old_load_timestamp AS load_timestamp, 'DELETE', true, changed_at FROM kinds WHERE kind = 'changed'
  UNION ALL
  SELECT customer_id, name, city, signup_date, load_timestamp, 'INSERT', true, changed_at FROM kinds WHERE kind = 'changed'
  UNION ALL
  SELECT customer_id, old_name AS name, old_city AS city, old_signup_date AS signup_date, old_load_timestamp AS load_timestamp, 'DELETE', false, changed_at FROM kinds WHERE kind = 'removed'
)
SELECT customer_id, _action, _is_update, changed_at,
  CASE WHEN _action = 'INSERT' AND NOT _is_update THEN 'INSERT'
       WHEN _action = 'INSERT' AND _is_update THEN 'UPDATE'
       WHEN _action = 'DELETE' AND _is_update THEN 'SKIP'
       ELSE 'DELETE' END AS change_type
FROM change_rows
