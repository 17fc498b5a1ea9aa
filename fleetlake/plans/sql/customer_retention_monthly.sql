-- customer_retention_monthly: DuckDB SQL over the tables of one folder, registered as views by name.
WITH placed AS (
  SELECT customer_id, CAST(date_trunc('month', order_ts) AS DATE) AS month, total
  FROM order_header WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM placed GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS month_no, cohort_size,
       count(DISTINCT customer_id) AS customers, count(*) AS orders, CAST(sum(total) AS DECIMAL(38,2)) AS revenue,
       CAST((2 * 10000 * count(DISTINCT customer_id) + cohort_size) // (2 * cohort_size) * 0.0001 AS DECIMAL(5,4)) AS retention
FROM placed JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
