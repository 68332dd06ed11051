-- order_streaks: reference result in DuckDB SQL over views named after the tables.
WITH d AS (
  SELECT DISTINCT customer_id, CAST(order_date AS DATE) AS day FROM food_orders
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
s AS (SELECT a.customer_id, a.day AS streak_start FROM d a
      WHERE NOT EXISTS (SELECT 1 FROM d b WHERE b.customer_id = a.customer_id AND b.day = a.day - 1)),
e AS (SELECT a.customer_id, a.day AS streak_end FROM d a
      WHERE NOT EXISTS (SELECT 1 FROM d b WHERE b.customer_id = a.customer_id AND b.day = a.day + 1)),
r AS (SELECT s.customer_id, s.streak_start, min(e.streak_end) AS streak_end
      FROM s JOIN e ON e.customer_id = s.customer_id AND e.streak_end >= s.streak_start
      GROUP BY s.customer_id, s.streak_start)
SELECT customer_id, streak_start, streak_end, CAST(streak_end - streak_start + 1 AS BIGINT) AS streak_days
FROM r WHERE streak_end - streak_start + 1 >= 2
