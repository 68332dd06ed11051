-- monthly_revenue_trend: reference result in DuckDB SQL over views named after the tables.
WITH m AS (SELECT strftime(order_date, '%Y-%m') AS year_month, sum(total_amount) AS revenue FROM food_orders GROUP BY 1),
l AS (SELECT year_month, revenue, lead(revenue) OVER (ORDER BY year_month NULLS FIRST) AS nxt FROM m)
SELECT year_month, CAST(revenue AS DOUBLE) AS revenue, CAST(nxt AS DOUBLE) AS next_month_revenue,
       CAST(nxt - revenue AS DOUBLE) AS growth,
       CASE WHEN revenue IS NULL OR revenue = 0 OR nxt IS NULL THEN NULL ELSE CAST(sign(nxt - revenue) * ((2 * abs(CAST((nxt - revenue) * 100 AS HUGEINT)) * 10000 + CAST((revenue) * 100 AS HUGEINT)) // (2 * CAST((revenue) * 100 AS HUGEINT))) AS DOUBLE) / 100 END AS growth_rate
FROM l
