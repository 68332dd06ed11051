-- monthly_cohort_retention: reference result in DuckDB SQL over views named after the tables.
WITH a AS (
  SELECT DISTINCT customer_id, year(order_date) * 12 + month(order_date) - 1 AS m
  FROM food_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer_id, min(m) AS cohort FROM a GROUP BY customer_id),
sz AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY cohort),
lat AS (SELECT max(m) AS latest FROM a),
grid AS (SELECT sz.cohort, sz.cohort_size, unnest(range(0, lat.latest - sz.cohort + 1)) AS months_since FROM sz CROSS JOIN lat),
act AS (SELECT f.cohort, a.m - f.cohort AS months_since, count(*) AS active FROM a JOIN f ON f.customer_id = a.customer_id GROUP BY f.cohort, a.m - f.cohort)
SELECT printf('%04d-%02d', grid.cohort // 12, grid.cohort % 12 + 1) AS cohort_month,
       CAST(grid.months_since AS BIGINT) AS months_since, grid.cohort_size,
       coalesce(act.active, 0) AS active_customers,
       CASE WHEN grid.cohort_size = 0 THEN NULL ELSE CAST((2 * (coalesce(act.active, 0)) * 10000 + (grid.cohort_size)) // (2 * (grid.cohort_size)) AS DOUBLE) / 100 END AS retention_pct
FROM grid LEFT JOIN act ON act.cohort = grid.cohort AND act.months_since = grid.months_since
