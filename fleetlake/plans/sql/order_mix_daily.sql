-- order_mix_daily: DuckDB SQL over the tables of one folder, registered as views by name.
WITH g AS (
  SELECT CAST((order_ts) AT TIME ZONE 'UTC' AS DATE) AS day, order_channel, payment_method, COUNT(*) AS orders,
         CAST(SUM(total) AS DECIMAL(38,2)) AS revenue
  FROM order_header GROUP BY 1, 2, 3)
SELECT day, order_channel, payment_method, orders, revenue,
       CASE WHEN (SUM(orders) OVER (PARTITION BY day)) = 0 OR (orders) IS NULL THEN NULL ELSE CAST(sign(CAST((orders) * 1 AS HUGEINT)) * ((abs(CAST((orders) * 1 AS HUGEINT)) * 20000 + CAST((SUM(orders) OVER (PARTITION BY day)) AS HUGEINT) * 1) // (2 * CAST((SUM(orders) OVER (PARTITION BY day)) AS HUGEINT) * 1)) * 0.0001 AS DECIMAL(5,4)) END AS share
FROM g
