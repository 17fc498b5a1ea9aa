-- menu_item_pairs: DuckDB SQL over the tables of one folder, registered as views by name.
WITH sold AS (SELECT DISTINCT order_id, menu_item_id AS item FROM order_item WHERE order_id IS NOT NULL AND menu_item_id IS NOT NULL),
counts AS (SELECT item, count(*) AS n FROM sold GROUP BY 1),
pairs AS (
  SELECT a.item AS item_a, b.item AS item_b, count(*) AS orders_together
  FROM sold a JOIN sold b ON a.order_id = b.order_id AND a.item < b.item GROUP BY 1, 2)
SELECT item_a, item_b, ma.item_name AS name_a, mb.item_name AS name_b, orders_together, ca.n AS orders_a, cb.n AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM sold) / (CAST(ca.n AS DOUBLE) * cb.n) AS lift
FROM pairs JOIN counts ca ON ca.item = item_a JOIN counts cb ON cb.item = item_b
LEFT JOIN menu_item ma ON ma.menu_item_id = item_a LEFT JOIN menu_item mb ON mb.menu_item_id = item_b
