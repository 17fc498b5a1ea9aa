-- topic_partition_stats: DuckDB SQL over the tables of one folder, registered as views by name.
WITH m AS (
  SELECT topic, "partition", "offset", COUNT(*) AS reads, min("timestamp") AS tmin, max("timestamp") AS tmax,
         bool_or("key" IS NULL) AS keyless
  FROM telemetry_records GROUP BY 1, 2, 3)
SELECT topic, "partition", SUM(reads)::BIGINT AS records, COUNT(*) AS messages, min("offset") AS min_offset,
       max("offset") AS max_offset, min(tmin) AS min_timestamp, max(tmax) AS max_timestamp,
       COUNT(*) FILTER (WHERE keyless) AS keyless_messages
FROM m GROUP BY 1, 2
