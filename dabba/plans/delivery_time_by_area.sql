-- delivery_time_by_area: reference result in DuckDB SQL over views named after the tables.
SELECT trim(string_split(c.location, ',')[1]) AS area,
       CASE WHEN count(d.delivery_time) = 0 THEN NULL ELSE CAST(trunc(sum(d.delivery_time) / count(d.delivery_time)) AS BIGINT) END AS avg_delivery_time
FROM customers c JOIN food_orders o ON o.customer_id = c.customer_id JOIN deliveries d ON d.order_id = o.order_id
WHERE c.location IS NOT NULL
GROUP BY 1
