-- revenue_anomalies: reference result in DuckDB SQL over views named after the tables.
WITH o AS (
  SELECT trim(string_split(c.location, ',')[3]) AS city, CAST(o.order_date AS DATE) AS day, o.status, o.total_amount
  FROM food_orders o JOIN customers c ON c.customer_id = o.customer_id
  WHERE o.order_date IS NOT NULL AND len(string_split(c.location, ',')) >= 3),
days AS (
  SELECT city, CAST(unnest(generate_series(min(day), (SELECT max(day) FROM o), INTERVAL 1 DAY)) AS DATE) AS day FROM o GROUP BY city),
r AS (
  SELECT days.city, days.day, coalesce(sum(total_amount) FILTER (WHERE status = 'Delivered'), 0) AS revenue
  FROM days LEFT JOIN o ON o.city = days.city AND o.day = days.day GROUP BY ALL),
u AS (
  SELECT a.city, a.day, a.revenue, median(b.revenue) AS usual, list(b.revenue) AS weeks
  FROM r a JOIN r b ON b.city = a.city AND b.day < a.day AND b.day >= a.day - 63 AND dayofweek(b.day) = dayofweek(a.day)
  GROUP BY ALL HAVING count(*) = 9),
v AS (SELECT *, list_median(list_transform(weeks, lambda w: abs(w - usual))) AS deviation FROM u)
SELECT city, day AS order_day, CAST(revenue AS DOUBLE) AS revenue, CAST(usual AS DOUBLE) AS usual_revenue,
       CAST(deviation AS DOUBLE) AS usual_deviation
FROM v WHERE usual <> 0 AND abs(revenue - usual) > 6 * deviation
