-- sales_cube: reference result in DuckDB SQL over views named after the tables.
WITH f AS (
  SELECT strftime(o.order_date, '%Y-%m') AS month, trim(string_split(c.location, ',')[3]) AS city, r.cuisine_type,
         o.payment_mode, o.status, o.total_amount, o.customer_id
  FROM food_orders o LEFT JOIN customers c ON c.customer_id = o.customer_id LEFT JOIN restaurants r ON r.restaurant_id = o.restaurant_id)
SELECT month, city, cuisine_type, payment_mode, grouping(month) = 1 AS all_months, grouping(city) = 1 AS all_cities,
       grouping(cuisine_type) = 1 AS all_cuisines, grouping(payment_mode) = 1 AS all_payments, count(*) AS orders,
       count(*) FILTER (WHERE status = 'Cancelled') AS cancelled_orders,
       CAST(coalesce(sum(total_amount) FILTER (WHERE status = 'Delivered'), 0) AS DOUBLE) AS delivered_revenue,
       count(DISTINCT customer_id) AS active_customers
FROM f GROUP BY CUBE (month, city, cuisine_type, payment_mode) HAVING count(*) > 0
