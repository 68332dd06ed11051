-- rider_average_delay: reference result in DuckDB SQL over views named after the tables.
SELECT r.delivery_person_id, r.name,
       CASE WHEN count(d.delivery_time - d.estimated_time) = 0 THEN NULL ELSE CAST(trunc(sum(d.delivery_time - d.estimated_time) / count(d.delivery_time - d.estimated_time)) AS BIGINT) END AS avg_delay_by_riders
FROM deliveries d JOIN riders r ON r.delivery_person_id = d.delivery_person_id
GROUP BY r.delivery_person_id, r.name
