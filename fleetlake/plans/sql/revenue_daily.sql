-- revenue_daily: DuckDB SQL over the tables of one folder, registered as views by name.
WITH rev AS (
  SELECT CAST((o.order_ts) AT TIME ZONE 'UTC' AS DATE) AS sales_date, o.truck_id, t.truck_name,
         COUNT(*) AS orders_cnt, CAST(SUM(o.total) AS DECIMAL(38,2)) AS revenue,
         CASE WHEN (COUNT(*)) = 0 OR (SUM(o.total)) IS NULL THEN NULL ELSE CAST(sign(CAST((SUM(o.total)) * 100 AS HUGEINT)) * ((abs(CAST((SUM(o.total)) * 100 AS HUGEINT)) * 200000000 + CAST((COUNT(*)) AS HUGEINT) * 100) // (2 * CAST((COUNT(*)) AS HUGEINT) * 100)) * 0.00000001 AS DECIMAL(38,8)) END AS avg_order_value
  FROM order_header o JOIN truck t ON o.truck_id = t.truck_id
  GROUP BY 1, 2, 3)
SELECT * FROM rev
