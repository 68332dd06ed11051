-- merge_order_updates: reference result in DuckDB SQL over views named after the tables.
WITH clean AS (
  SELECT update_id, order_id, customer_id, restaurant_id,
         CASE f WHEN 'placed' THEN 'Placed' WHEN 'accepted' THEN 'Accepted' WHEN 'out for delivery' THEN 'Out for Delivery'
                WHEN 'delivered' THEN 'Delivered' WHEN 'cancelled' THEN 'Cancelled' WHEN 'not fulfilled' THEN 'Not Fulfilled' END AS status,
         event_time, received_at, total_amount, payment_mode, source
  FROM (SELECT *, lower(upper(regexp_replace(status, '^\s+|\s+$', '', 'g'))) AS f
        FROM (SELECT DISTINCT ON (update_id) * FROM order_updates))
  WHERE f IN ('placed', 'accepted', 'out for delivery', 'delivered', 'cancelled', 'not fulfilled')),
latest AS (SELECT order_id, status FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC, received_at DESC, update_id DESC) AS rn FROM clean) WHERE rn = 1),
price AS (SELECT order_id, total_amount FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC, received_at DESC, update_id DESC) AS rn FROM clean WHERE status <> 'Placed' AND total_amount IS NOT NULL) WHERE rn = 1),
placed AS (SELECT order_id, customer_id, restaurant_id, payment_mode, total_amount FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC, received_at DESC, update_id DESC) AS rn FROM clean WHERE status = 'Placed') WHERE rn = 1),
first_event AS (SELECT order_id, min(event_time) AS t FROM clean GROUP BY order_id),
mapped AS (SELECT order_id, CASE WHEN status IN ('Placed', 'Accepted', 'Out for Delivery') THEN 'Pending' ELSE status END AS new_status FROM latest)
SELECT o.order_id, o.customer_id, o.restaurant_id, o.order_date,
       CASE WHEN m.order_id IS NOT NULL THEN m.new_status ELSE o.status END AS status,
       CAST(coalesce(pr.total_amount, o.total_amount) AS DOUBLE) AS total_amount, o.payment_mode
FROM food_orders o LEFT JOIN mapped m ON m.order_id = o.order_id LEFT JOIN price pr ON pr.order_id = o.order_id
UNION ALL
SELECT m.order_id, pl.customer_id, pl.restaurant_id, fe.t AS order_date, m.new_status AS status,
       CAST(coalesce(pr.total_amount, pl.total_amount) AS DOUBLE) AS total_amount, pl.payment_mode
FROM mapped m LEFT JOIN placed pl ON pl.order_id = m.order_id LEFT JOIN price pr ON pr.order_id = m.order_id
     LEFT JOIN first_event fe ON fe.order_id = m.order_id
WHERE m.order_id NOT IN (SELECT order_id FROM food_orders)
