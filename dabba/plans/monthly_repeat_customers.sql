-- monthly_repeat_customers: reference result in DuckDB SQL over views named after the tables.
SELECT c.name, strftime(o.order_date, '%y-%b') AS order_month, count(*) AS total_orders
FROM customers c JOIN food_orders o ON o.customer_id = c.customer_id
GROUP BY c.name, strftime(o.order_date, '%y-%b')
HAVING count(*) > 1
