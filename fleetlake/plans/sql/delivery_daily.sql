-- delivery_daily: DuckDB SQL over the tables of one folder, registered as views by name.
SELECT CAST((o.order_ts) AT TIME ZONE 'UTC' AS DATE) AS day, o.truck_id, max(t.truck_name) AS truck_name, COUNT(*) AS deliveries,
       CASE WHEN (COUNT(d.prep_time_min)) = 0 OR (SUM(d.prep_time_min)) IS NULL THEN NULL ELSE CAST(sign(CAST((SUM(d.prep_time_min)) * 1 AS HUGEINT)) * ((abs(CAST((SUM(d.prep_time_min)) * 1 AS HUGEINT)) * 200 + CAST((COUNT(d.prep_time_min)) AS HUGEINT) * 1) // (2 * CAST((COUNT(d.prep_time_min)) AS HUGEINT) * 1)) * 0.01 AS DECIMAL(10,2)) END AS avg_prep_min,
       CASE WHEN (COUNT(d.delivery_time_min)) = 0 OR (SUM(d.delivery_time_min)) IS NULL THEN NULL ELSE CAST(sign(CAST((SUM(d.delivery_time_min)) * 1 AS HUGEINT)) * ((abs(CAST((SUM(d.delivery_time_min)) * 1 AS HUGEINT)) * 200 + CAST((COUNT(d.delivery_time_min)) AS HUGEINT) * 1) // (2 * CAST((COUNT(d.delivery_time_min)) AS HUGEINT) * 1)) * 0.01 AS DECIMAL(10,2)) END AS avg_delivery_min,
       CAST(SUM(d.distance_km) AS DECIMAL(38,3)) AS total_km,
       CASE WHEN (COUNT(d.distance_km)) = 0 OR (SUM(d.distance_km)) IS NULL THEN NULL ELSE CAST(sign(CAST((SUM(d.distance_km)) * 1000 AS HUGEINT)) * ((abs(CAST((SUM(d.distance_km)) * 1000 AS HUGEINT)) * 2000 + CAST((COUNT(d.distance_km)) AS HUGEINT) * 1000) // (2 * CAST((COUNT(d.distance_km)) AS HUGEINT) * 1000)) * 0.001 AS DECIMAL(10,3)) END AS avg_km
FROM delivery d JOIN order_header o ON d.order_id = o.order_id JOIN truck t ON o.truck_id = t.truck_id
GROUP BY 1, 2
