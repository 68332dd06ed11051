-- retained_customers: reference result in DuckDB SQL over views named after the tables.
SELECT customer_id, count(*) AS total_orders FROM food_orders GROUP BY customer_id HAVING count(*) > 2
