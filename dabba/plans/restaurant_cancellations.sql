-- restaurant_cancellations: reference result in DuckDB SQL over views named after the tables.
WITH s AS (
  SELECT r.restaurant_id, r.name, count(*) AS total_orders, count(*) FILTER (WHERE o.status = 'Cancelled') AS total_cancel_order
  FROM restaurants r JOIN food_orders o ON o.restaurant_id = r.restaurant_id
  GROUP BY r.restaurant_id, r.name)
SELECT restaurant_id, name, total_orders, total_cancel_order, CASE WHEN total_orders = 0 THEN NULL ELSE CAST((2 * (total_cancel_order) * 10000 + (total_orders)) // (2 * (total_orders)) AS DOUBLE) / 100 END AS cancel_rate FROM s
