-- rider_ranking: reference result in DuckDB SQL over views named after the tables.
WITH s AS (
  SELECT r.delivery_person_id, r.name, count(*) AS total_deliveries,
         CASE WHEN count(d.delivery_time) = 0 THEN NULL ELSE CAST(trunc(sum(d.delivery_time) / count(d.delivery_time)) AS BIGINT) END AS avg_delivery_time,
         count(*) FILTER (WHERE d.delivery_status = 'Delivered') AS successful_deliveries
  FROM deliveries d JOIN riders r ON r.delivery_person_id = d.delivery_person_id
  GROUP BY r.delivery_person_id, r.name)
SELECT delivery_person_id, name, total_deliveries, avg_delivery_time, successful_deliveries,
       rank() OVER (ORDER BY total_deliveries DESC, avg_delivery_time ASC NULLS FIRST) AS delivery_rank
FROM s
