-- Rejected INSERT rows of raw_customers with their load time and the first failing rule.
SELECT customer_id, name, city, CASE WHEN regexp_full_match(trim(signup_date, ' '), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(signup_date, ' '), '%Y-%m-%d')::DATE WHEN regexp_full_match(trim(signup_date, ' '), '\d{2}/\d{2}/\d{4}') THEN try_strptime(trim(signup_date, ' '), '%m/%d/%Y')::DATE WHEN regexp_full_match(trim(signup_date, ' '), '\d{2}-[A-Za-z]{3}-\d{4}') THEN try_strptime(trim(signup_date, ' '), '%d-%b-%Y')::DATE END AS signup_date, changed_at AS load_timestamp, error_message
FROM (SELECT *, CASE WHEN (customer_id IS NULL OR trim(customer_id, ' ') = '') THEN 'CUSTOMER_ID NULL' WHEN (name IS NULL OR trim(name, ' ') = '') THEN 'NAME NULL' WHEN (CASE WHEN regexp_full_match(trim(signup_date, ' '), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(signup_date, ' '), '%Y-%m-%d')::DATE WHEN regexp_full_match(trim(signup_date, ' '), '\d{2}/\d{2}/\d{4}') THEN try_strptime(trim(signup_date, ' '), '%m/%d/%Y')::DATE WHEN regexp_full_match(trim(signup_date, ' '), '\d{2}-[A-Za-z]{3}-\d{4}') THEN try_strptime(trim(signup_date, ' '), '%d-%b-%Y')::DATE END) IS NULL THEN 'INVALID DATE' ELSE 'VALID' END AS error_message FROM raw_customers WHERE _action = 'INSERT')
WHERE error_message <> 'VALID'
