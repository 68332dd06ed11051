-- peak_order_hours: reference result in DuckDB SQL over views named after the tables.
SELECT strftime(order_date, '%I %p') AS order_time, count(*) AS total_order FROM food_orders GROUP BY 1
