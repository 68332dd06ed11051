-- load_customers: reference result in DuckDB SQL over views named after the tables.
SELECT * FROM customers
WHERE customer_id IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) = 1)
