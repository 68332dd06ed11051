-- city_summary: reference result in DuckDB SQL over views named after the tables.
WITH cc AS (SELECT customer_id, trim(string_split(location, ',')[3]) AS city FROM customers WHERE location IS NOT NULL AND len(string_split(location, ',')) >= 3),
o AS (
  SELECT customer_id, count(*) AS n, count(*) FILTER (WHERE status = 'Cancelled') AS canc,
         sum(total_amount) FILTER (WHERE status = 'Delivered') AS rev
  FROM food_orders GROUP BY customer_id),
g AS (
  SELECT cc.city, count(*) AS customers, count(o.customer_id) AS ordering_customers,
         coalesce(sum(o.n), 0) AS orders, sum(o.rev) AS rev, coalesce(sum(o.canc), 0) AS canc
  FROM cc LEFT JOIN o ON o.customer_id = cc.customer_id GROUP BY cc.city)
SELECT city, customers, ordering_customers, orders, CAST(rev AS DOUBLE) AS delivered_revenue,
       CASE WHEN orders = 0 THEN NULL ELSE CAST((2 * (canc) * 10000 + (orders)) // (2 * (orders)) AS DOUBLE) / 100 END AS cancel_rate
FROM g
