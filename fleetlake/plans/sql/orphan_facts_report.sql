-- orphan_facts_report: DuckDB SQL over the tables of one folder, registered as views by name.
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM telemetry_records),
parsed AS (
  SELECT topic, "partition", "offset", "timestamp",
         CASE WHEN json_valid(value) THEN
           CASE WHEN json_type(value) = 'OBJECT'
                 AND len(json_keys(value)) = len(list_distinct(json_keys(value))) THEN value END
         END AS value
  FROM rec),
fields AS (
  SELECT topic, "partition", "offset", "timestamp",
         CASE WHEN value IS NOT NULL THEN coalesce(CASE WHEN json_type(value, '$.EVENT_TS') <> 'NULL' THEN json_extract_string(value, '$.EVENT_TS') END, CASE WHEN json_type(value, '$.event_ts') <> 'NULL' THEN json_extract_string(value, '$.event_ts') END) END AS ts_t,
         CASE WHEN value IS NOT NULL THEN coalesce(CASE WHEN json_type(value, '$.TRUCK_ID') <> 'NULL' THEN json_extract_string(value, '$.TRUCK_ID') END, CASE WHEN json_type(value, '$.truck_id') <> 'NULL' THEN json_extract_string(value, '$.truck_id') END) END AS truck_id,
         CASE WHEN value IS NOT NULL THEN coalesce(CASE WHEN json_type(value, '$.EVENT_TYPE') <> 'NULL' THEN json_extract_string(value, '$.EVENT_TYPE') END, CASE WHEN json_type(value, '$.event_type') <> 'NULL' THEN json_extract_string(value, '$.event_type') END) END AS event_type,
         CASE WHEN value IS NOT NULL THEN coalesce(CASE WHEN json_type(value, '$.AMOUNT') <> 'NULL' THEN json_extract_string(value, '$.AMOUNT') END, CASE WHEN json_type(value, '$.amount') <> 'NULL' THEN json_extract_string(value, '$.amount') END) END AS amt_t
  FROM parsed),
typed AS (
  SELECT CASE WHEN regexp_matches(ts_t, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
              THEN TRY_CAST(replace(regexp_replace(ts_t, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END AS event_ts,
         truck_id, event_type,
         TRY_CAST(ROUND(TRY_CAST(trim(amt_t) AS DECIMAL(38,6)), 2) AS DECIMAL(10,2)) AS amount,
         topic, "partition", "offset", epoch_ms("timestamp") AS create_time
  FROM fields),
f AS (
  SELECT 'orders' AS source, truck_id FROM order_header
  UNION ALL SELECT 'reviews', truck_id FROM review
  UNION ALL SELECT 'telemetry', truck_id FROM typed),
j AS (SELECT f.source, f.truck_id, t.truck_id IS NOT NULL AS known FROM f LEFT JOIN truck t ON f.truck_id = t.truck_id)
SELECT source, COUNT(*) FILTER (WHERE truck_id IS NULL) AS null_truck_rows,
       COUNT(*) FILTER (WHERE truck_id IS NOT NULL AND NOT known) AS unknown_truck_rows,
       COUNT(DISTINCT CASE WHEN truck_id IS NOT NULL AND NOT known THEN truck_id END) AS unknown_trucks
FROM j GROUP BY source
