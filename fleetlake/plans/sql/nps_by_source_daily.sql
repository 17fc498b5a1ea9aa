-- nps_by_source_daily: DuckDB SQL over the tables of one folder, registered as views by name.
SELECT CAST((r.review_ts) AT TIME ZONE 'UTC' AS DATE) AS review_date, lower(trim(r.source)) AS source, COUNT(*) AS reviews_cnt,
       COUNT(*) FILTER (WHERE r.rating >= 9) AS promoters_cnt, COUNT(*) FILTER (WHERE r.rating <= 6) AS detractors_cnt,
       CASE WHEN (COUNT(*)) = 0 OR (100 * (COUNT(*) FILTER (WHERE r.rating >= 9) - COUNT(*) FILTER (WHERE r.rating <= 6))) IS NULL THEN NULL ELSE CAST(sign(CAST((100 * (COUNT(*) FILTER (WHERE r.rating >= 9) - COUNT(*) FILTER (WHERE r.rating <= 6))) * 1 AS HUGEINT)) * ((abs(CAST((100 * (COUNT(*) FILTER (WHERE r.rating >= 9) - COUNT(*) FILTER (WHERE r.rating <= 6))) * 1 AS HUGEINT)) * 200 + CAST((COUNT(*)) AS HUGEINT) * 1) // (2 * CAST((COUNT(*)) AS HUGEINT) * 1)) * 0.01 AS DECIMAL(5,2)) END AS nps_score
FROM review r JOIN truck t ON r.truck_id = t.truck_id GROUP BY 1, 2
