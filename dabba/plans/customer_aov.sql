-- customer_aov: reference result in DuckDB SQL over views named after the tables.
SELECT c.customer_id, c.name, count(*) AS total_orders, CAST(sum(o.total_amount) AS DOUBLE) AS total_spending,
  CASE WHEN count(o.total_amount) = 0 THEN NULL ELSE CAST((2 * CAST(sum(o.total_amount) * 100 AS HUGEINT) + count(o.total_amount)) // (2 * count(o.total_amount)) AS DOUBLE) / 100 END AS aov
FROM customers c JOIN food_orders o ON o.customer_id = c.customer_id
GROUP BY c.customer_id, c.name
