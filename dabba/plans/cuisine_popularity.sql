-- cuisine_popularity: reference result in DuckDB SQL over views named after the tables.
SELECT r.cuisine_type, count(*) AS total_orders
FROM restaurants r JOIN food_orders o ON o.restaurant_id = r.restaurant_id
GROUP BY r.cuisine_type
