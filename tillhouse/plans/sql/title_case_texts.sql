-- Each distinct raw name, city and category, trimmed of spaces and title-cased.
WITH texts AS (
  SELECT name AS raw_value FROM raw_customers
  UNION
  SELECT city FROM raw_customers
  UNION
  SELECT category FROM raw_products
)
SELECT raw_value, array_to_string(list_transform(regexp_extract_all(trim(raw_value, ' '), '[\p{L}\p{N}'']+|[^\p{L}\p{N}'']'), lambda w: upper(w[1]) || lower(w[2:])), '') AS cleaned
FROM texts
WHERE raw_value IS NOT NULL
