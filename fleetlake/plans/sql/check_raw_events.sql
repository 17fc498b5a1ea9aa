-- check_raw_events: DuckDB SQL over the tables of one folder, registered as views by name.
WITH t AS (
  SELECT CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
                   AND len(json_keys(value)) = len(list_distinct(json_keys(value)))
                   AND json_type(value, '$.EVENT_TS') = 'VARCHAR'
              THEN json_extract_string(value, '$.EVENT_TS') END AS ts
  FROM telemetry_records)
SELECT COUNT(*) AS raw_rows, max(ts) AS max_event_ts FROM t WHERE starts_with(ts, '2026-09-15T18')
