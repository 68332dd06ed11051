-- inactive_riders_literal: reference result in DuckDB SQL over views named after the tables.
WITH a AS (SELECT date_trunc('day', max(order_date)) + INTERVAL 1 DAY AS as_of FROM food_orders),
m AS (SELECT delivery_person_id, max(delivery_time) AS mx FROM deliveries GROUP BY delivery_person_id)
SELECT r.delivery_person_id, r.name, CAST(m.mx AS BIGINT) AS last_delivery_date
FROM riders r LEFT JOIN m ON m.delivery_person_id = r.delivery_person_id CROSS JOIN a
WHERE m.mx IS NULL OR CAST(DATE '1900-01-01' + CAST(m.mx AS INTEGER) AS TIMESTAMP) < a.as_of - INTERVAL 30 DAY
