-- load_food_orders: reference result in DuckDB SQL over views named after the tables.
SELECT * FROM food_orders
WHERE order_id IN (SELECT order_id FROM food_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) = 1)
