-- restaurant_monthly_revenue_trend: reference result in DuckDB SQL over views named after the tables.
WITH m AS (
  SELECT restaurant_id, strftime(order_date, '%Y-%m') AS year_month, sum(total_amount) AS revenue
  FROM food_orders WHERE status = 'Delivered' AND order_date IS NOT NULL GROUP BY 1, 2),
l AS (SELECT *, lag(revenue) OVER (PARTITION BY restaurant_id ORDER BY year_month) AS prev FROM m)
SELECT restaurant_id, year_month, CAST(revenue AS DOUBLE) AS revenue, CAST(prev AS DOUBLE) AS prev_month_revenue,
       CASE WHEN prev IS NULL OR prev = 0 OR revenue IS NULL THEN NULL ELSE CAST(sign(revenue - prev) * ((2 * abs(CAST((revenue - prev) * 100 AS HUGEINT)) * 10000 + CAST((prev) * 100 AS HUGEINT)) // (2 * CAST((prev) * 100 AS HUGEINT))) AS DOUBLE) / 100 END AS growth_rate
FROM l
