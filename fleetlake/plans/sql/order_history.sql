-- order_history: DuckDB SQL over the tables of one folder, registered as views by name.
WITH versions AS (
  SELECT order_id, NULL AS seq, order_ts AS valid_from, coalesce(_deleted, false) AS is_deleted, true AS told,
         truck_id, customer_id, order_ts, order_channel, order_status, subtotal, tax, tip, total, payment_method
  FROM order_header
  UNION ALL
  SELECT DISTINCT order_id, change_seq, changed_at, change_op = 'delete', change_op <> 'delete',
         truck_id, customer_id, order_ts, order_channel, order_status, subtotal, tax, tip, total, payment_method
  FROM order_changes),
numbered AS (
  SELECT *, row_number() OVER w AS version, lead(valid_from) OVER w AS valid_to
  FROM versions WINDOW w AS (PARTITION BY order_id ORDER BY seq NULLS FIRST)),
filled AS (
  SELECT *, max(CASE WHEN told THEN version END) OVER (PARTITION BY order_id ORDER BY version) AS source FROM numbered)
SELECT v.order_id, CAST(v.version AS INTEGER) AS version, v.valid_from, v.valid_to, v.is_deleted,
       s.truck_id, s.customer_id, s.order_ts, s.order_channel, s.order_status, s.subtotal, s.tax, s.tip, s.total, s.payment_method
FROM filled v LEFT JOIN numbered s ON s.order_id = v.order_id AND s.version = v.source
