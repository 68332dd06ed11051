-- order_facts: reference result in DuckDB SQL over views named after the tables.
WITH l AS (
  SELECT DISTINCT ON (order_id) *, count(*) OVER (PARTITION BY order_id) AS attempts FROM deliveries ORDER BY order_id, delivery_id DESC)
SELECT o.order_id, o.order_date, o.status, CAST(o.total_amount AS DOUBLE) AS total_amount, o.payment_mode, o.customer_id,
       trim(string_split(c.location, ',')[1]) AS area, trim(string_split(c.location, ',')[3]) AS city, o.restaurant_id,
       r.name AS restaurant_name, r.cuisine_type, coalesce(l.attempts, 0) AS attempts, l.delivery_status, l.delivery_person_id,
       p.name AS rider_name, l.delivery_time, l.estimated_time
FROM food_orders o LEFT JOIN l ON l.order_id = o.order_id LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN restaurants r ON r.restaurant_id = o.restaurant_id LEFT JOIN riders p ON p.delivery_person_id = l.delivery_person_id
