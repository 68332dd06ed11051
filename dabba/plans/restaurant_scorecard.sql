-- restaurant_scorecard: reference result in DuckDB SQL over views named after the tables.
WITH o AS (
  SELECT restaurant_id, count(*) AS n, sum(total_amount) FILTER (WHERE status = 'Delivered') AS rev,
         count(*) FILTER (WHERE status = 'Cancelled') AS canc
  FROM food_orders GROUP BY restaurant_id),
d AS (
  SELECT o.restaurant_id, sum(d.delivery_time) AS mins, count(d.delivery_time) AS timed
  FROM deliveries d JOIN food_orders o ON o.order_id = d.order_id
  WHERE d.delivery_status = 'Delivered' GROUP BY o.restaurant_id)
SELECT r.restaurant_id, r.name, r.cuisine_type, CAST(r.rating AS DOUBLE) AS rating, coalesce(o.n, 0) AS total_orders,
       CAST(o.rev AS DOUBLE) AS delivered_revenue,
       CASE WHEN coalesce(o.n, 0) = 0 THEN NULL ELSE CAST((2 * (o.canc) * 10000 + (coalesce(o.n, 0))) // (2 * (coalesce(o.n, 0))) AS DOUBLE) / 100 END AS cancel_rate,
       CASE WHEN coalesce(d.timed, 0) = 0 THEN NULL ELSE CAST(sign(d.mins) * ((2 * abs(d.mins) * 100 + coalesce(d.timed, 0)) // (2 * coalesce(d.timed, 0))) AS DOUBLE) / 100 END AS avg_delivery_time
FROM restaurants r LEFT JOIN o ON o.restaurant_id = r.restaurant_id LEFT JOIN d ON d.restaurant_id = r.restaurant_id
