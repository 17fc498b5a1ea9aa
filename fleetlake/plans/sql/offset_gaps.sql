-- offset_gaps: DuckDB SQL over the tables of one folder, registered as views by name.
WITH d AS (SELECT DISTINCT topic, "partition", "offset" FROM telemetry_records),
l AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM d)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM l WHERE "offset" - prev > 1
