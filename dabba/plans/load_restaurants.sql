-- load_restaurants: reference result in DuckDB SQL over views named after the tables.
SELECT * FROM restaurants
WHERE restaurant_id IN (SELECT restaurant_id FROM restaurants WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id HAVING count(*) = 1)
