-- Customers by the month of their first order: who orders again in later months, and for how much.
WITH firsts AS (
  SELECT customer_id, min(date_trunc('month', order_date))::DATE AS cohort_month FROM validated_orders GROUP BY ALL
), sizes AS (
  SELECT cohort_month, count(*) AS cohort_customers FROM firsts GROUP BY ALL
), months AS (
  SELECT cohort_month, datediff('month', cohort_month, order_date)::INTEGER AS months_later,
    count(DISTINCT customer_id) AS active_customers, sum(total_amount)::DECIMAL(20,2) AS order_value
  FROM validated_orders JOIN firsts USING (customer_id) GROUP BY ALL
)
SELECT cohort_month, months_later, cohort_customers, active_customers,
  -- Half away from zero in whole numbers: hundredths of a percent, plus a half.
  (((active_customers * 20000 + cohort_customers) // (2 * cohort_customers))::DECIMAL(9,0) * 0.01)::DECIMAL(5,2)
    AS retention_pct,
  order_value
FROM months JOIN sizes USING (cohort_month)
