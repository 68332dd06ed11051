-- top_riders_by_revenue: reference result in DuckDB SQL over views named after the tables.
WITH j AS (
  SELECT r.delivery_person_id, r.name, o.total_amount
  FROM riders r JOIN deliveries d ON d.delivery_person_id = r.delivery_person_id
  JOIN food_orders o ON o.order_id = d.order_id
  WHERE o.status = 'Delivered'),
s AS (
  SELECT delivery_person_id, name, count(*) AS total_orders, sum(total_amount) AS total_revenue,
         CASE WHEN count(total_amount) = 0 THEN NULL
              ELSE CAST((2 * CAST(sum(total_amount) * 100 AS HUGEINT) * 10000 + count(total_amount)) // (2 * count(total_amount)) AS DOUBLE) / 1000000
         END AS avg_revenue
  FROM j GROUP BY delivery_person_id, name),
t AS (SELECT * FROM s ORDER BY total_revenue DESC NULLS LAST, delivery_person_id LIMIT 5)
SELECT delivery_person_id, name, total_orders, CAST(total_revenue AS DOUBLE) AS total_revenue, avg_revenue,
       rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS rank_over_total_rev
FROM t
