-- rating_vs_sales: reference result in DuckDB SQL over views named after the tables.
SELECT r.restaurant_id, r.name, CAST((CAST(r.rating * 100 AS BIGINT) + 5) // 10 AS DOUBLE) / 10 AS avg_rating,
       CASE WHEN count(o.total_amount) = 0 THEN NULL ELSE CAST((2 * CAST(sum(o.total_amount) * 100 AS HUGEINT) + count(o.total_amount)) // (2 * count(o.total_amount)) AS DOUBLE) / 100 END AS avg_revenue
FROM restaurants r JOIN food_orders o ON o.restaurant_id = r.restaurant_id
GROUP BY r.restaurant_id, r.name, r.rating
