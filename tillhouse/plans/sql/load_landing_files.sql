-- Landed lines split by position into four fields; headers, empty and malformed lines skipped; NULL tokens read.
WITH parts AS (
  SELECT file_name, line_no, string_split(line, ',') AS f
  FROM landing_lines
  WHERE line_no > 1 AND line <> ''
)
SELECT regexp_extract(file_name, '(?:^|/)incoming/([^/]+)/', 1) AS entity, file_name, line_no,
  CASE WHEN f[1] IN ('', 'NULL', 'null') THEN NULL ELSE f[1] END AS field1,
  CASE WHEN f[2] IN ('', 'NULL', 'null') THEN NULL ELSE f[2] END AS field2,
  CASE WHEN f[3] IN ('', 'NULL', 'null') THEN NULL ELSE f[3] END AS field3,
  CASE WHEN f[4] IN ('', 'NULL', 'null') THEN NULL ELSE f[4] END AS field4
FROM parts
WHERE len(f) = 4
