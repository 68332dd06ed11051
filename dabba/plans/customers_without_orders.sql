-- customers_without_orders: reference result in DuckDB SQL over views named after the tables.
SELECT c.customer_id, c.name, CAST(NULL AS BIGINT) AS order_id, CAST(NULL AS TIMESTAMP) AS order_date
FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM food_orders o WHERE o.customer_id = c.customer_id)
