-- rating_revenue_correlation: reference result in DuckDB SQL over views named after the tables.
WITH rv AS (SELECT restaurant_id, sum(total_amount) AS revenue FROM food_orders WHERE status = 'Delivered' GROUP BY 1),
p AS (
  SELECT CAST(r.rating AS DOUBLE) AS x, CAST(rv.revenue AS DOUBLE) AS y
  FROM restaurants r JOIN rv ON rv.restaurant_id = r.restaurant_id
  WHERE r.rating IS NOT NULL AND rv.revenue IS NOT NULL)
SELECT count(*) AS restaurants,
       CASE WHEN count(*) < 2 OR stddev_samp(x) = 0 OR stddev_samp(y) = 0 THEN NULL ELSE corr(x, y) END AS correlation
FROM p
