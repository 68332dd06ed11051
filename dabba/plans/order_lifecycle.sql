-- order_lifecycle: reference result in DuckDB SQL over views named after the tables.
WITH clean AS (
  SELECT update_id, order_id, customer_id, restaurant_id,
         CASE f WHEN 'placed' THEN 'Placed' WHEN 'accepted' THEN 'Accepted' WHEN 'out for delivery' THEN 'Out for Delivery'
                WHEN 'delivered' THEN 'Delivered' WHEN 'cancelled' THEN 'Cancelled' WHEN 'not fulfilled' THEN 'Not Fulfilled' END AS status,
         event_time, received_at, total_amount, payment_mode, source
  FROM (SELECT *, lower(upper(regexp_replace(status, '^\s+|\s+$', '', 'g'))) AS f
        FROM (SELECT DISTINCT ON (update_id) * FROM order_updates))
  WHERE f IN ('placed', 'accepted', 'out for delivery', 'delivered', 'cancelled', 'not fulfilled')),
ends AS (SELECT order_id, status, lag(status) OVER (PARTITION BY order_id ORDER BY event_time, received_at, update_id) AS before
         FROM clean WHERE status IN ('Delivered', 'Cancelled', 'Not Fulfilled')),
reversed AS (SELECT order_id, count(*) AS reversals FROM ends WHERE status <> before GROUP BY order_id),
times AS (
  SELECT order_id, min(event_time) FILTER (WHERE status = 'Placed') AS placed_at,
         min(event_time) FILTER (WHERE status = 'Accepted') AS accepted_at,
         min(event_time) FILTER (WHERE status = 'Out for Delivery') AS out_at,
         min(event_time) FILTER (WHERE status IN ('Delivered', 'Cancelled', 'Not Fulfilled')) AS finished_at,
         last(status ORDER BY event_time, received_at, update_id) AS final_status
  FROM clean GROUP BY order_id)
SELECT order_id, placed_at, accepted_at, out_at, finished_at,
       CAST(trunc((epoch_us(accepted_at) - epoch_us(placed_at)) / 1000000) AS BIGINT) AS accept_s,
       CAST(trunc((epoch_us(out_at) - epoch_us(accepted_at)) / 1000000) AS BIGINT) AS kitchen_s,
       CAST(trunc((epoch_us(finished_at) - epoch_us(out_at)) / 1000000) AS BIGINT) AS ride_s,
       final_status, coalesce(reversals, 0) AS reversals
FROM times LEFT JOIN reversed USING (order_id)
