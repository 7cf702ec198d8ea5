-- Net changes between the validated customers before 2024-07-01 and at the end, compared on name, city and signup date.
WITH labelled AS (
  SELECT *, CASE WHEN (customer_id IS NULL OR trim(customer_id, ' ') = '') THEN 'CUSTOMER_ID NULL' WHEN (name IS NULL OR trim(name, ' ') = '') THEN 'NAME NULL' WHEN (CASE WHEN regexp_full_match(trim(signup_date, ' '), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(signup_date, ' '), '%Y-%m-%d')::DATE WHEN regexp_full_match(trim(signup_date, ' '), '\d{2}/\d{2}/\d{4}') THEN try_strptime(trim(signup_date, ' '), '%m/%d/%Y')::DATE WHEN regexp_full_match(trim(signup_date, ' '), '\d{2}-[A-Za-z]{3}-\d{4}') THEN try_strptime(trim(signup_date, ' '), '%d-%b-%Y')::DATE END) IS NULL THEN 'INVALID DATE' ELSE 'VALID' END AS record_status FROM raw_customers
), valid AS (
  SELECT trim(customer_id, ' ') AS customer_id, array_to_string(list_transform(regexp_extract_all(trim(name, ' '), '[\p{L}\p{N}'']+|[^\p{L}\p{N}'']'), lambda w: upper(w[1]) || lower(w[2:])), '') AS name, array_to_string(list_transform(regexp_extract_all(trim(city, ' '), '[\p{L}\p{N}'']+|[^\p{L}\p{N}'']'), lambda w: upper(w[1]) || lower(w[2:])), '') AS city, CASE WHEN regexp_full_match(trim(signup_date, ' '), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(signup_date, ' '), '%Y-%m-%d')::DATE WHEN regexp_full_match(trim(signup_date, ' '), '\d{2}/\d{2}/\d{4}') THEN try_strptime(trim(signup_date, ' '), '%m/%d/%Y')::DATE WHEN regexp_full_match(trim(signup_date, ' '), '\d{2}-[A-Za-z]{3}-\d{4}') THEN try_strptime(trim(signup_date, ' '), '%d-%b-%Y')::DATE END AS signup_date, _action, changed_at, file_name, file_row
  FROM labelled WHERE record_status = 'VALID'
), last_line AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY file_name DESC, file_row DESC) AS rn FROM valid
), batches AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at) AS next_change
  FROM last_line WHERE rn = 1
), before AS (
  SELECT customer_id, name, city, signup_date FROM batches
  WHERE _action = 'INSERT' AND changed_at < TIMESTAMP '2024-07-01 00:00:00'
    AND (next_change IS NULL OR next_change >= TIMESTAMP '2024-07-01 00:00:00')
), after AS (
  SELECT customer_id, name, city, signup_date FROM batches WHERE _action = 'INSERT' AND next_change IS NULL
), joined AS (
  SELECT coalesce(b.customer_id, a.customer_id) AS customer_id,
    b.customer_id IS NOT NULL AS in_before, a.customer_id IS NOT NULL AS in_after,
    b.name AS b_name, b.city AS b_city, b.signup_date AS b_signup_date,
    a.name AS a_name, a.city AS a_city, a.signup_date AS a_signup_date,
    (b.name IS NOT DISTINCT FROM a.name AND b.city IS NOT DISTINCT FROM a.city
     AND b.signup_date IS NOT DISTINCT FROM a.signup_date) AS same
  FROM before b FULL OUTER JOIN after a ON b.customer_id = a.customer_id
)
SELECT customer_id, a_name AS name, a_city AS city, a_signup_date AS signup_date, 'INSERT' AS _action, false AS _is_update
FROM joined WHERE in_after AND NOT in_before
UNION ALL
SELECT customer_id, b_name, b_city, b_signup_date, 'DELETE', false FROM joined WHERE in_before AND NOT in_after
UNION ALL
SELECT customer_id, b_name, b_city, b_signup_date, 'DELETE', true FROM joined WHERE in_before AND in_after AND NOT same
UNION ALL
SELECT customer_id, a_name, a_city, a_signup_date, 'INSERT', true FROM joined WHERE in_before AND in_after AND NOT same
