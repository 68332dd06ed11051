-- top_restaurants_by_revenue: reference result in DuckDB SQL over views named after the tables.
WITH s AS (
  SELECT r.restaurant_id, r.name, sum(o.total_amount) AS total_revenue
  FROM restaurants r JOIN food_orders o ON o.restaurant_id = r.restaurant_id
  WHERE o.status = 'Delivered'
  GROUP BY r.restaurant_id, r.name)
SELECT restaurant_id, name, CAST(total_revenue AS DOUBLE) AS total_revenue
FROM s ORDER BY total_revenue DESC NULLS LAST, restaurant_id LIMIT 10
