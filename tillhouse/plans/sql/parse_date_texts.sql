-- Each distinct raw signup or order date text and its date: yyyy-MM-dd, MM/dd/yyyy or dd-MMM-yyyy after trimming spaces.
WITH texts AS (
  SELECT signup_date AS raw_value FROM raw_customers
  UNION
  SELECT order_date FROM raw_orders
)
SELECT raw_value, CASE WHEN regexp_full_match(trim(raw_value, ' '), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(raw_value, ' '), '%Y-%m-%d')::DATE WHEN regexp_full_match(trim(raw_value, ' '), '\d{2}/\d{2}/\d{4}') THEN try_strptime(trim(raw_value, ' '), '%m/%d/%Y')::DATE WHEN regexp_full_match(trim(raw_value, ' '), '\d{2}-[A-Za-z]{3}-\d{4}') THEN try_strptime(trim(raw_value, ' '), '%d-%b-%Y')::DATE END AS parsed
FROM texts
WHERE raw_value IS NOT NULL
