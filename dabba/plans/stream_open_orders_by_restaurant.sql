-- stream_open_orders_by_restaurant: reference result in DuckDB SQL over views named after the tables.
WITH clean AS (
  SELECT update_id, order_id, customer_id, restaurant_id,
         CASE f WHEN 'placed' THEN 'Placed' WHEN 'accepted' THEN 'Accepted' WHEN 'out for delivery' THEN 'Out for Delivery'
                WHEN 'delivered' THEN 'Delivered' WHEN 'cancelled' THEN 'Cancelled' WHEN 'not fulfilled' THEN 'Not Fulfilled' END AS status,
         event_time, received_at, total_amount, payment_mode, source
  FROM (SELECT *, lower(upper(regexp_replace(status, '^\s+|\s+$', '', 'g'))) AS f
        FROM (SELECT DISTINCT ON (update_id) * FROM order_updates))
  WHERE f IN ('placed', 'accepted', 'out for delivery', 'delivered', 'cancelled', 'not fulfilled')),
latest AS (SELECT order_id, status FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC, received_at DESC, update_id DESC) AS rn FROM clean) WHERE rn = 1),
placed AS (SELECT order_id, restaurant_id FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC, received_at DESC, update_id DESC) AS rn FROM clean WHERE status = 'Placed') WHERE rn = 1),
first_placed AS (SELECT order_id, min(event_time) AS t FROM clean WHERE status = 'Placed' GROUP BY order_id)
SELECT p.restaurant_id, count(*) AS open_orders, min(f.t) AS oldest_open_at
FROM latest l LEFT JOIN placed p ON p.order_id = l.order_id LEFT JOIN first_placed f ON f.order_id = l.order_id
WHERE l.status IN ('Placed', 'Accepted', 'Out for Delivery')
GROUP BY p.restaurant_id
