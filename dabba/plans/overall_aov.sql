-- overall_aov: reference result in DuckDB SQL over views named after the tables.
SELECT count(*) AS total_orders, CAST(sum(total_amount) AS DOUBLE) AS total_spending,
  CASE WHEN count(total_amount) = 0 THEN NULL ELSE CAST((2 * CAST(sum(total_amount) * 100 AS HUGEINT) + count(total_amount)) // (2 * count(total_amount)) AS DOUBLE) / 100 END AS aov
FROM food_orders
