-- topic_search: DuckDB SQL over the tables of one folder, registered as views by name.
SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM telemetry_records
WHERE regexp_matches(value, '2026-09-15T18:0')
