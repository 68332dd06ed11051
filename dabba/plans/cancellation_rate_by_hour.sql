-- cancellation_rate_by_hour: reference result in DuckDB SQL over views named after the tables.
WITH s AS (
  SELECT hour(order_date) AS order_hour, count(*) AS total_orders, count(*) FILTER (WHERE status = 'Cancelled') AS total_cancel
  FROM food_orders WHERE order_date IS NOT NULL AND status IS NOT NULL GROUP BY 1)
SELECT CAST(order_hour AS BIGINT) AS order_hour, total_orders, total_cancel, CASE WHEN total_orders = 0 THEN NULL ELSE CAST((2 * (total_cancel) * 10000 + (total_orders)) // (2 * (total_orders)) AS DOUBLE) / 100 END AS cancel_rate FROM s
