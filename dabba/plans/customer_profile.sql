-- customer_profile: reference result in DuckDB SQL over views named after the tables.
WITH s AS (
  SELECT customer_id, count(*) AS total_orders,
         count(*) FILTER (WHERE status = 'Delivered') AS delivered_orders,
         count(*) FILTER (WHERE status = 'Cancelled') AS cancelled_orders,
         sum(total_amount) FILTER (WHERE status = 'Delivered') AS delivered_spend,
         min(order_date) AS first_order_at, max(order_date) AS last_order_at,
         count(DISTINCT CAST(order_date AS DATE)) AS order_days
  FROM food_orders WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT c.customer_id, c.name, trim(string_split(c.location, ',')[1]) AS area, trim(string_split(c.location, ',')[3]) AS city,
       coalesce(s.total_orders, 0) AS total_orders, coalesce(s.delivered_orders, 0) AS delivered_orders,
       coalesce(s.cancelled_orders, 0) AS cancelled_orders, CAST(s.delivered_spend AS DOUBLE) AS delivered_spend,
       s.first_order_at, s.last_order_at, coalesce(s.order_days, 0) AS order_days
FROM customers c LEFT JOIN s ON s.customer_id = c.customer_id
