-- ops_daily: DuckDB SQL over the tables of one folder, registered as views by name.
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
ops AS (
  SELECT CAST(e.event_ts AS DATE) AS ops_date, e.truck_id, t.truck_name,
         CASE WHEN (COUNT(CASE WHEN event_type = 'SPEED_KMH' THEN amount END)) = 0 OR (SUM(CASE WHEN event_type = 'SPEED_KMH' THEN amount END)) IS NULL THEN NULL ELSE CAST(sign(CAST((SUM(CASE WHEN event_type = 'SPEED_KMH' THEN amount END)) * 100 AS HUGEINT)) * ((abs(CAST((SUM(CASE WHEN event_type = 'SPEED_KMH' THEN amount END)) * 100 AS HUGEINT)) * 200000000 + CAST((COUNT(CASE WHEN event_type = 'SPEED_KMH' THEN amount END)) AS HUGEINT) * 100) // (2 * CAST((COUNT(CASE WHEN event_type = 'SPEED_KMH' THEN amount END)) AS HUGEINT) * 100)) * 0.00000001 AS DECIMAL(38,8)) END AS avg_speed_kmh,
         CAST(SUM(CASE WHEN event_type = 'IDLE_MIN' THEN amount ELSE 0 END) AS DECIMAL(38,2)) AS idle_minutes,
         CAST(SUM(CASE WHEN event_type = 'FUEL_GALLONS' THEN amount ELSE 0 END) AS DECIMAL(38,2)) AS fuel_gallons,
         CASE WHEN (COUNT(CASE WHEN event_type = 'FRIDGE_TEMP_C' THEN amount END)) = 0 OR (SUM(CASE WHEN event_type = 'FRIDGE_TEMP_C' THEN amount END)) IS NULL THEN NULL ELSE CAST(sign(CAST((SUM(CASE WHEN event_type = 'FRIDGE_TEMP_C' THEN amount END)) * 100 AS HUGEINT)) * ((abs(CAST((SUM(CASE WHEN event_type = 'FRIDGE_TEMP_C' THEN amount END)) * 100 AS HUGEINT)) * 200000000 + CAST((COUNT(CASE WHEN event_type = 'FRIDGE_TEMP_C' THEN amount END)) AS HUGEINT) * 100) // (2 * CAST((COUNT(CASE WHEN event_type = 'FRIDGE_TEMP_C' THEN amount END)) AS HUGEINT) * 100)) * 0.00000001 AS DECIMAL(38,8)) END AS avg_fridge_temp_c,
         CAST(SUM(CASE WHEN event_type = 'MAINT_COST' THEN amount ELSE 0 END) AS DECIMAL(38,2)) AS maint_cost
  FROM typed e JOIN truck t ON e.truck_id = t.truck_id
  WHERE e.event_ts IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT * FROM ops
