-- check_reviews_daily: DuckDB SQL over the tables of one folder, registered as views by name.
SELECT CAST((review_ts) AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS cnt, AVG(rating)::DOUBLE AS avg_rating
FROM review WHERE review_ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' AND review_ts < TIMESTAMPTZ '2027-01-01 00:00:00+00' GROUP BY 1
