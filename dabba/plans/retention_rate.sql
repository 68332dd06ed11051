-- retention_rate: reference result in DuckDB SQL over views named after the tables.
WITH p AS (SELECT customer_id, count(*) AS n FROM food_orders WHERE customer_id IS NOT NULL GROUP BY customer_id),
s AS (SELECT count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS returning_customers FROM p)
SELECT customers, returning_customers, CASE WHEN customers = 0 THEN NULL ELSE CAST((2 * (returning_customers) * 10000 + (customers)) // (2 * (customers)) AS DOUBLE) / 100 END AS retention_pct FROM s
