-- cancellations_by_hour: reference result in DuckDB SQL over views named after the tables.
SELECT strftime(order_date, '%I %p') AS cancel_time, count(*) FILTER (WHERE status = 'Cancelled') AS total_cancel FROM food_orders GROUP BY 1
