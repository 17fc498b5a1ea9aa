-- order_pricing_mismatches: DuckDB SQL over the tables of one folder, registered as views by name.
WITH lines AS (
  SELECT order_id, SUM(ROUND(unit_price * qty, 2)) AS s, COUNT(*) AS n, COUNT(ROUND(unit_price * qty, 2)) AS priced
  FROM order_item GROUP BY order_id),
sub AS (
  SELECT o.order_id, o.order_channel,
         CAST(CASE WHEN l.n IS NULL THEN 0 WHEN l.n = l.priced THEN l.s END AS DECIMAL(38,2)) AS subtotal
  FROM order_header o LEFT JOIN lines l ON o.order_id = l.order_id),
priced AS (
  SELECT order_id, order_channel, subtotal,
         CAST(ROUND(subtotal * 0.085, 2) AS DECIMAL(38,2)) AS tax,
         CAST(ROUND(subtotal * CASE WHEN order_channel = 'walkup' THEN 0.05 ELSE 0.10 END, 2) AS DECIMAL(38,2)) AS tip
  FROM sub),
p AS (SELECT order_id, subtotal, tax, tip, CAST(subtotal + tax + tip AS DECIMAL(38,2)) AS total FROM priced),
j AS (
  SELECT o.order_id, CAST(o.subtotal AS DECIMAL(38,2)) AS stored_subtotal, CAST(o.tax AS DECIMAL(38,2)) AS stored_tax,
         CAST(o.tip AS DECIMAL(38,2)) AS stored_tip, CAST(o.total AS DECIMAL(38,2)) AS stored_total,
         p.subtotal AS priced_subtotal, p.tax AS priced_tax, p.tip AS priced_tip, p.total AS priced_total
  FROM order_header o JOIN p ON o.order_id = p.order_id),
m AS (
  SELECT *, concat_ws(',',
      CASE WHEN NOT coalesce(stored_subtotal = priced_subtotal, false) THEN 'subtotal' END,
      CASE WHEN NOT coalesce(stored_tax = priced_tax, false) THEN 'tax' END,
      CASE WHEN NOT coalesce(stored_tip = priced_tip, false) THEN 'tip' END,
      CASE WHEN NOT coalesce(stored_total = priced_total, false) THEN 'total' END) AS mismatch
  FROM j)
SELECT * FROM m WHERE mismatch <> ''
