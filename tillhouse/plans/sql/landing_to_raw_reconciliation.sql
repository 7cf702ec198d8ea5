-- Landed files against the raw feeds: line n of a file is row n - 1 of its feed.
WITH feed_rows AS (
  SELECT file_name, file_row, count(*) AS loads
  FROM (
    SELECT file_name, file_row, _action FROM raw_customers UNION ALL
    SELECT file_name, file_row, _action FROM raw_products UNION ALL
    SELECT file_name, file_row, _action FROM raw_orders UNION ALL
    SELECT file_name, file_row, _action FROM raw_order_items UNION ALL
    SELECT file_name, file_row, _action FROM raw_user_activity)
  WHERE _action = 'INSERT' GROUP BY ALL
), totals AS (
  SELECT file_name, sum(loads) AS all_loads FROM feed_rows GROUP BY ALL
), files AS (
  SELECT file_name,
    count(*) FILTER (line_no > 1) AS data_lines,
    count(*) FILTER (loadable) AS loadable_lines,
    count(*) FILTER (loadable AND loads > 0) AS loaded_lines,
    count(*) FILTER (loadable AND loads > 1) AS repeated_lines,
    coalesce(sum(loads) FILTER (loadable), 0) AS line_loads
  FROM (SELECT *, line_no > 1 AND len(string_split(line, ',')) = 4 AS loadable FROM landing_archive) l
  LEFT JOIN (SELECT file_name, file_row + 1 AS line_no, loads FROM feed_rows) USING (file_name, line_no)
  GROUP BY ALL
)
SELECT file_name, data_lines, loadable_lines, loaded_lines, repeated_lines,
  (coalesce(all_loads, 0) - line_loads)::BIGINT AS stray_rows,
  CASE WHEN loadable_lines = 0 THEN 'NOTHING TO LOAD'
    WHEN loaded_lines = 0 THEN 'NOT LOADED'
    WHEN loaded_lines < loadable_lines THEN 'INCOMPLETE'
    WHEN repeated_lines = loadable_lines THEN 'LOADED TWICE'
    ELSE 'LOADED' END AS status
FROM files LEFT JOIN totals USING (file_name)
