-- weekly_repeat_customers: reference result in DuckDB SQL over views named after the tables.
SELECT c.customer_id, c.name, CAST(date_trunc('week', o.order_date) AS DATE) AS week_start, count(*) AS total_orders
FROM customers c JOIN food_orders o ON o.customer_id = c.customer_id
WHERE o.order_date IS NOT NULL
GROUP BY c.customer_id, c.name, CAST(date_trunc('week', o.order_date) AS DATE)
HAVING count(*) > 1
