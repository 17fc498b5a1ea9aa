-- soft_delete_summary: DuckDB SQL over the tables of one folder, registered as views by name.
SELECT 'truck' AS table_name, COUNT(*) AS "rows", COUNT(*) FILTER (WHERE _deleted) AS deleted_rows,
       COUNT(*) FILTER (WHERE NOT _deleted) AS live_rows, COUNT(*) FILTER (WHERE _deleted IS NULL) AS unflagged_rows
FROM truck
UNION ALL
SELECT 'customer_profile' AS table_name, COUNT(*) AS "rows", COUNT(*) FILTER (WHERE _deleted) AS deleted_rows,
       COUNT(*) FILTER (WHERE NOT _deleted) AS live_rows, COUNT(*) FILTER (WHERE _deleted IS NULL) AS unflagged_rows
FROM customer_profile
UNION ALL
SELECT 'order_header' AS table_name, COUNT(*) AS "rows", COUNT(*) FILTER (WHERE _deleted) AS deleted_rows,
       COUNT(*) FILTER (WHERE NOT _deleted) AS live_rows, COUNT(*) FILTER (WHERE _deleted IS NULL) AS unflagged_rows
FROM order_header
UNION ALL
SELECT 'review' AS table_name, COUNT(*) AS "rows", COUNT(*) FILTER (WHERE _deleted) AS deleted_rows,
       COUNT(*) FILTER (WHERE NOT _deleted) AS live_rows, COUNT(*) FILTER (WHERE _deleted IS NULL) AS unflagged_rows
FROM review
