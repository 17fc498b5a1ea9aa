-- fridge_warm_episodes: DuckDB SQL over the tables of one folder, registered as views by name.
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
moments AS (
  SELECT e.truck_id, t.truck_name, event_ts, count(*) FILTER (amount > 8) AS hot, max(amount) FILTER (amount > 8) AS peak
  FROM typed e JOIN truck t ON e.truck_id = t.truck_id
  WHERE event_ts IS NOT NULL AND event_type = 'FRIDGE_TEMP_C' AND amount IS NOT NULL
  GROUP BY ALL),
placed AS (
  SELECT *, lead(event_ts) OVER w AS following, count(*) FILTER (hot = 0) OVER w AS cold_before
  FROM moments WINDOW w AS (PARTITION BY truck_id ORDER BY event_ts))
SELECT truck_id, truck_name, min(event_ts) AS started_at, max(event_ts) AS ended_at, CAST(sum(hot) AS BIGINT) AS readings,
       max(peak) AS peak_temp_c, arg_max(coalesce(following, TIMESTAMP 'infinity'), event_ts) AS after_it,
       CASE WHEN after_it <> TIMESTAMP 'infinity' THEN after_it END AS recovered_at
FROM placed WHERE hot > 0 GROUP BY truck_id, truck_name, cold_before
