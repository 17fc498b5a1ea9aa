-- review_safe: DuckDB SQL over the tables of one folder, registered as views by name.
SELECT review_id, truck_id, review_ts, rating, source, useful_count FROM review WHERE NOT coalesce(_deleted, false)
