-- rider_peak_load: reference result in DuckDB SQL over views named after the tables.
WITH d AS (
  SELECT d.delivery_id, d.delivery_person_id, r.name, o.order_date AS a, o.order_date + to_minutes(CAST(d.delivery_time AS BIGINT)) AS b
  FROM deliveries d JOIN riders r ON r.delivery_person_id = d.delivery_person_id JOIN food_orders o ON o.order_id = d.order_id
  WHERE d.delivery_status = 'Delivered' AND d.delivery_time > 0 AND o.order_date IS NOT NULL),
at_start AS (
  SELECT x.delivery_person_id, x.a, count(DISTINCT y.delivery_id) AS load
  FROM d x JOIN d y ON y.delivery_person_id = x.delivery_person_id AND y.a <= x.a AND x.a < y.b GROUP BY ALL),
peak AS (SELECT DISTINCT ON (delivery_person_id) * FROM at_start ORDER BY delivery_person_id, load DESC, a),
cuts AS (SELECT DISTINCT delivery_person_id, unnest([a, b]) AS t FROM d),
spans AS (SELECT delivery_person_id, t, lead(t) OVER (PARTITION BY delivery_person_id ORDER BY t) AS u FROM cuts),
busy AS (
  SELECT s.delivery_person_id, s.t, s.u FROM spans s JOIN d ON d.delivery_person_id = s.delivery_person_id AND d.a <= s.t AND s.t < d.b
  GROUP BY ALL HAVING count(*) > 1),
shared AS (SELECT delivery_person_id, sum(epoch_us(u) - epoch_us(t)) // 1000000 AS s FROM busy GROUP BY ALL)
SELECT d.delivery_person_id, d.name, count(*) AS deliveries, any_value(p.load) AS peak_load, any_value(p.a) AS peak_at,
       CAST(coalesce(any_value(s.s), 0) AS BIGINT) AS shared_seconds
FROM d JOIN peak p ON p.delivery_person_id = d.delivery_person_id LEFT JOIN shared s ON s.delivery_person_id = d.delivery_person_id
GROUP BY d.delivery_person_id, d.name
