-- check_orders_daily: DuckDB SQL over the tables of one folder, registered as views by name.
SELECT CAST((order_ts) AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS orders, CAST(SUM(total) AS DECIMAL(38,2)) AS revenue
FROM order_header WHERE order_ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' GROUP BY 1
