-- cancellations_by_area: reference result in DuckDB SQL over views named after the tables.
SELECT trim(string_split(c.location, ',')[1]) AS area, count(*) FILTER (WHERE o.status = 'Cancelled') AS total_cancel
FROM customers c JOIN food_orders o ON o.customer_id = c.customer_id
WHERE c.location IS NOT NULL
GROUP BY 1
