-- lost_revenue: reference result in DuckDB SQL over views named after the tables.
SELECT CAST(sum(total_amount) AS DOUBLE) AS total_lost_revenue FROM food_orders WHERE status = 'Cancelled'
