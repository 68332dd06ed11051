-- top_customers: reference result in DuckDB SQL over views named after the tables.
WITH s AS (
  SELECT c.customer_id, c.name, sum(o.total_amount) AS spend
  FROM customers c JOIN food_orders o ON o.customer_id = c.customer_id
  WHERE o.status = 'Delivered'
  GROUP BY c.customer_id, c.name)
SELECT customer_id, name, CAST(spend AS DOUBLE) AS total_amount_spend
FROM s ORDER BY spend DESC NULLS LAST, customer_id LIMIT 10
