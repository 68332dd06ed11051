-- inactive_riders: reference result in DuckDB SQL over views named after the tables.
WITH a AS (SELECT date_trunc('day', max(order_date)) + INTERVAL 1 DAY AS as_of FROM food_orders),
c AS (
  SELECT d.delivery_person_id, o.order_date + to_minutes(d.delivery_time) AS done
  FROM deliveries d JOIN food_orders o ON o.order_id = d.order_id
  WHERE d.delivery_status = 'Delivered' AND o.order_date IS NOT NULL AND d.delivery_time IS NOT NULL),
l AS (SELECT c.delivery_person_id, max(c.done) AS last FROM c CROSS JOIN a WHERE c.done <= a.as_of GROUP BY c.delivery_person_id)
SELECT r.delivery_person_id, r.name, l.last AS last_delivery_at
FROM riders r LEFT JOIN l ON l.delivery_person_id = r.delivery_person_id CROSS JOIN a
WHERE l.last IS NULL OR l.last < a.as_of - INTERVAL 30 DAY
