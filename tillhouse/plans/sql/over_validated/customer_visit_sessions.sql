-- Visits: activities of one customer that follow each other within 30 minutes.
WITH marked AS (
  SELECT *, coalesce(activity_time - lag(activity_time) OVER w > INTERVAL 30 MINUTE, true)::INTEGER AS opens
  FROM validated_user_activity WINDOW w AS (PARTITION BY customer_id ORDER BY activity_time)
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY customer_id ORDER BY activity_time) AS visit FROM marked
)
SELECT customer_id, min(activity_time) AS visit_start, max(activity_time) AS visit_end, count(*) AS activities,
  count(*) FILTER (activity_type = 'view') AS view_count,
  count(*) FILTER (activity_type = 'add_to_cart') AS cart_count,
  count(*) FILTER (activity_type = 'purchase') AS purchase_count,
  min(activity_time) FILTER (activity_type = 'purchase') AS first_purchase_time
FROM numbered GROUP BY customer_id, visit
