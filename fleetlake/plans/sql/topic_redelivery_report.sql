-- topic_redelivery_report: DuckDB SQL over the tables of one folder, registered as views by name.
WITH m AS (SELECT DISTINCT topic, "partition", "offset", value FROM telemetry_records),
c AS (SELECT topic, "partition", COUNT(*) AS records FROM telemetry_records GROUP BY 1, 2),
v AS (SELECT topic, "partition", COUNT(*) AS messages, COUNT(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS vals
      FROM m GROUP BY 1, 2)
SELECT c.topic, c."partition", c.records, v.messages, c.records - v.messages AS redelivered,
       v.messages - v.vals AS repeated_payloads
FROM c JOIN v ON c.topic = v.topic AND c."partition" = v."partition"
