-- topic_tail: DuckDB SQL over the tables of one folder, registered as views by name.
SELECT topic, "partition", "offset", "timestamp", "key", value FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset" DESC) AS r
  FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp", "key", value FROM telemetry_records))
WHERE r <= 1
