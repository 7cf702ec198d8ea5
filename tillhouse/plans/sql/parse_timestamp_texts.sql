-- Each distinct raw activity time text and its timestamp: an ISO date with optional HH:mm[:ss[.ffffff]].
SELECT DISTINCT activity_time AS raw_value, CASE WHEN regexp_full_match(trim(activity_time, ' '), '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?') AND (length(trim(activity_time, ' ')) = 10 OR (CAST(substr(trim(activity_time, ' '), 12, 2) AS INTEGER) <= 23 AND CAST(substr(trim(activity_time, ' '), 15, 2) AS INTEGER) <= 59 AND (length(trim(activity_time, ' ')) = 16 OR CAST(substr(trim(activity_time, ' '), 18, 2) AS INTEGER) <= 59))) THEN TRY_CAST(replace(trim(activity_time, ' '), 'T', ' ') AS TIMESTAMP) END AS parsed
FROM raw_user_activity
WHERE activity_time IS NOT NULL
