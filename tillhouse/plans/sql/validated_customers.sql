-- The validated customers table after every batch: last valid line per key and batch; INSERT upserts, DELETE removes.
WITH labelled AS (
  SELECT *, CASE WHEN (customer_id IS NULL OR trim(customer_id, ' ') = '') THEN 'CUSTOMER_ID NULL' WHEN (name IS NULL OR trim(name, ' ') = '') THEN 'NAME NULL' WHEN (CASE WHEN regexp_full_match(trim(signup_date, ' '), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(signup_date, ' '), '%Y-%m-%d')::DATE WHEN regexp_full_match(trim(signup_date, ' '), '\d{2}/\d{2}/\d{4}') THEN try_strptime(trim(signup_date, ' '), '%m/%d/%Y')::DATE WHEN regexp_full_match(trim(signup_date, ' '), '\d{2}-[A-Za-z]{3}-\d{4}') THEN try_strptime(trim(signup_date, ' '), '%d-%b-%Y')::DATE END) IS NULL THEN 'INVALID DATE' ELSE 'VALID' END AS record_status FROM raw_customers
), valid AS (
  SELECT trim(customer_id, ' ') AS customer_id, array_to_string(list_transform(regexp_extract_all(trim(name, ' '), '[\p{L}\p{N}'']+|[^\p{L}\p{N}'']'), lambda w: upper(w[1]) || lower(w[2:])), '') AS name, array_to_string(list_transform(regexp_extract_all(trim(city, ' '), '[\p{L}\p{N}'']+|[^\p{L}\p{N}'']'), lambda w: upper(w[1]) || lower(w[2:])), '') AS city, CASE WHEN regexp_full_match(trim(signup_date, ' '), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(signup_date, ' '), '%Y-%m-%d')::DATE WHEN regexp_full_match(trim(signup_date, ' '), '\d{2}/\d{2}/\d{4}') THEN try_strptime(trim(signup_date, ' '), '%m/%d/%Y')::DATE WHEN regexp_full_match(trim(signup_date, ' '), '\d{2}-[A-Za-z]{3}-\d{4}') THEN try_strptime(trim(signup_date, ' '), '%d-%b-%Y')::DATE END AS signup_date, _action, changed_at, file_name, file_row
  FROM labelled WHERE record_status = 'VALID'
), last_line AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY file_name DESC, file_row DESC) AS rn FROM valid
), batches AS (
  SELECT *,
    coalesce(lag(_action = 'INSERT') OVER (PARTITION BY customer_id ORDER BY changed_at), false) AS was_present,
    lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at) AS next_change
  FROM last_line WHERE rn = 1
), stamped AS (
  SELECT *, max(CASE WHEN _action = 'INSERT' AND NOT was_present THEN changed_at END)
    OVER (PARTITION BY customer_id ORDER BY changed_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS load_timestamp
  FROM batches
)
SELECT customer_id, name, city, signup_date, load_timestamp
FROM stamped
WHERE next_change IS NULL AND _action = 'INSERT'
