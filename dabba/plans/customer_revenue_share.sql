-- customer_revenue_share: reference result in DuckDB SQL over views named after the tables.
WITH t AS (
  SELECT c.customer_id, c.name, sum(o.total_amount) AS customer_total
  FROM customers c JOIN food_orders o ON o.customer_id = c.customer_id
  WHERE o.status = 'Delivered'
  GROUP BY c.customer_id, c.name),
g AS (SELECT sum(customer_total) AS grand FROM t)
SELECT t.customer_id, t.name, CAST(t.customer_total AS DOUBLE) AS customer_total,
  CASE WHEN g.grand IS NULL OR g.grand = 0 OR t.customer_total IS NULL THEN NULL
       ELSE CAST(sign(t.customer_total) * ((2 * abs(CAST((t.customer_total) * 100 AS HUGEINT)) * 10000 + CAST((g.grand) * 100 AS HUGEINT)) // (2 * CAST((g.grand) * 100 AS HUGEINT))) AS DOUBLE) / 100 END AS revenue_percentage
FROM t CROSS JOIN g
