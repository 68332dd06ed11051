-- rider_scorecard: reference result in DuckDB SQL over views named after the tables.
WITH a AS (
  SELECT delivery_person_id, count(*) AS attempts, count(*) FILTER (WHERE delivery_status = 'Delivered') AS successes,
         sum(delivery_time - estimated_time) AS dsum, count(delivery_time - estimated_time) AS dn
  FROM deliveries GROUP BY delivery_person_id),
c AS (
  SELECT d.delivery_person_id, sum(o.total_amount) AS carried
  FROM deliveries d JOIN food_orders o ON o.order_id = d.order_id
  WHERE d.delivery_status = 'Delivered' GROUP BY d.delivery_person_id)
SELECT r.delivery_person_id, r.name, coalesce(a.attempts, 0) AS attempts, coalesce(a.successes, 0) AS successes,
       CASE WHEN coalesce(a.attempts, 0) = 0 THEN NULL ELSE CAST((2 * (a.successes) * 10000 + (coalesce(a.attempts, 0))) // (2 * (coalesce(a.attempts, 0))) AS DOUBLE) / 100 END AS success_pct,
       CASE WHEN coalesce(a.dn, 0) = 0 THEN NULL ELSE CAST(sign(a.dsum) * ((2 * abs(a.dsum) * 100 + coalesce(a.dn, 0)) // (2 * coalesce(a.dn, 0))) AS DOUBLE) / 100 END AS avg_delay,
       CAST(c.carried AS DOUBLE) AS carried_revenue
FROM riders r LEFT JOIN a ON a.delivery_person_id = r.delivery_person_id LEFT JOIN c ON c.delivery_person_id = r.delivery_person_id
