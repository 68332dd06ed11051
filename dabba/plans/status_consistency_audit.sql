-- status_consistency_audit: reference result in DuckDB SQL over views named after the tables.
WITH a AS (
  SELECT order_id, count(*) AS attempts, count(*) FILTER (WHERE delivery_status = 'Delivered') AS successes
  FROM deliveries GROUP BY order_id),
j AS (
  SELECT o.order_id, o.status, coalesce(a.attempts, 0) AS attempts, coalesce(a.successes, 0) AS successes
  FROM food_orders o LEFT JOIN a ON a.order_id = o.order_id)
SELECT order_id, 'delivered_without_success' AS issue, status, attempts, successes FROM j WHERE status = 'Delivered' AND successes = 0
UNION ALL
SELECT order_id, 'success_on_unfinished', status, attempts, successes FROM j WHERE (status IS NULL OR status <> 'Delivered') AND successes > 0
UNION ALL
SELECT order_id, 'many_successes', status, attempts, successes FROM j WHERE successes >= 2
