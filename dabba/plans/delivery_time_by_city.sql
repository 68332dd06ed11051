-- delivery_time_by_city: reference result in DuckDB SQL over views named after the tables.
WITH cc AS (SELECT customer_id, trim(string_split(location, ',')[3]) AS city FROM customers WHERE location IS NOT NULL AND len(string_split(location, ',')) >= 3)
SELECT cc.city, CASE WHEN count(d.delivery_time) = 0 THEN NULL ELSE CAST(sign(sum(d.delivery_time)) * ((2 * abs(sum(d.delivery_time)) * 100 + count(d.delivery_time)) // (2 * count(d.delivery_time))) AS DOUBLE) / 100 END AS avg_delivery_time
FROM cc JOIN food_orders o ON o.customer_id = cc.customer_id JOIN deliveries d ON d.order_id = o.order_id
GROUP BY cc.city
