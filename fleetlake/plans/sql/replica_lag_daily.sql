-- replica_lag_daily: DuckDB SQL over the tables of one folder, registered as views by name.
SELECT CAST((order_ts) AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE epoch_us(_synced_at) - epoch_us(order_ts) > 3600000000) AS late_orders,
       COUNT(*) FILTER (WHERE CAST((_synced_at) AT TIME ZONE 'UTC' AS DATE) > CAST((order_ts) AT TIME ZONE 'UTC' AS DATE)) AS next_day_orders,
       max(CAST(floor((epoch_us(_synced_at) - epoch_us(order_ts)) / 1000000.0) AS BIGINT)) AS max_lag_seconds
FROM order_header WHERE order_ts IS NOT NULL AND _synced_at IS NOT NULL GROUP BY 1
