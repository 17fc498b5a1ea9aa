-- customer_safe: DuckDB SQL over the tables of one folder, registered as views by name.
SELECT customer_id, source_system, created_at FROM customer_profile WHERE NOT coalesce(_deleted, false)
