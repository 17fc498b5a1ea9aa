-- menu_item_sales_daily: DuckDB SQL over the tables of one folder, registered as views by name.
WITH g AS (
  SELECT CAST((o.order_ts) AT TIME ZONE 'UTC' AS DATE) AS day, i.menu_item_id, COUNT(*) AS lines, CAST(SUM(i.qty) AS BIGINT) AS units,
         CAST(SUM(ROUND(i.unit_price * i.qty, 2)) AS DECIMAL(38,2)) AS revenue
  FROM order_item i JOIN order_header o ON i.order_id = o.order_id GROUP BY 1, 2)
SELECT g.day, g.menu_item_id, m.item_name, g.lines, g.units, g.revenue
FROM g LEFT JOIN menu_item m ON g.menu_item_id = m.menu_item_id
