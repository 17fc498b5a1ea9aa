-- top_useful_reviews: DuckDB SQL over the tables of one folder, registered as views by name.
SELECT * FROM (
  SELECT truck_id, CAST(row_number() OVER (PARTITION BY truck_id ORDER BY useful_count DESC NULLS LAST,
             review_ts DESC NULLS LAST, review_id ASC) AS INTEGER) AS rank,
         review_id, review_ts, rating, source, useful_count
  FROM review WHERE NOT coalesce(_deleted, false) AND truck_id IS NOT NULL)
WHERE rank <= 3
