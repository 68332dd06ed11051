-- ingest_order_updates: reference result in DuckDB SQL over views named after the tables.
WITH clean AS (
  SELECT update_id, order_id, customer_id, restaurant_id,
         CASE f WHEN 'placed' THEN 'Placed' WHEN 'accepted' THEN 'Accepted' WHEN 'out for delivery' THEN 'Out for Delivery'
                WHEN 'delivered' THEN 'Delivered' WHEN 'cancelled' THEN 'Cancelled' WHEN 'not fulfilled' THEN 'Not Fulfilled' END AS status,
         event_time, received_at, total_amount, payment_mode, source
  FROM (SELECT *, lower(upper(regexp_replace(status, '^\s+|\s+$', '', 'g'))) AS f
        FROM (SELECT DISTINCT ON (update_id) * FROM order_updates))
  WHERE f IN ('placed', 'accepted', 'out for delivery', 'delivered', 'cancelled', 'not fulfilled'))
SELECT update_id, order_id, customer_id, restaurant_id, status, event_time, received_at,
       CAST(total_amount AS DOUBLE) AS total_amount, payment_mode, source
FROM clean
