-- revenue_concentration: reference result in DuckDB SQL over views named after the tables.
WITH s AS (
  SELECT o.customer_id, coalesce(sum(o.total_amount), 0) AS spend, count(*) AS n
  FROM food_orders o JOIN customers c ON c.customer_id = o.customer_id WHERE o.status = 'Delivered' GROUP BY o.customer_id),
p AS (SELECT *, row_number() OVER (ORDER BY spend DESC, customer_id) AS i, count(*) OVER () AS buyers FROM s),
d AS (
  SELECT 1 + (10 * (i - 1)) // buyers AS decile, count(*) AS customers, count(*) FILTER (WHERE n = 1) AS one_time_customers,
         sum(spend) AS revenue
  FROM p GROUP BY 1),
t AS (SELECT *, CAST(sum(revenue) OVER () * 100 AS HUGEINT) AS total, CAST(revenue * 100 AS HUGEINT) AS own,
             CAST(sum(revenue) OVER (ORDER BY decile) * 100 AS HUGEINT) AS so_far FROM d)
SELECT decile, customers, one_time_customers, CAST(revenue AS DOUBLE) AS revenue,
       CASE WHEN total <> 0 THEN CAST((2 * own * 10000 + total) // (2 * total) AS DOUBLE) / 100 END AS revenue_pct,
       CASE WHEN total <> 0 THEN CAST((2 * so_far * 10000 + total) // (2 * total) AS DOUBLE) / 100 END AS cumulative_pct
FROM t
