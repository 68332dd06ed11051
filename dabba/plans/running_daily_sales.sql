-- running_daily_sales: reference result in DuckDB SQL over views named after the tables.
WITH d AS (SELECT CAST(order_date AS DATE) AS orders_dates, sum(total_amount) AS daily_sales FROM food_orders GROUP BY 1)
SELECT orders_dates, CAST(daily_sales AS DOUBLE) AS daily_sales,
       CAST(sum(daily_sales) OVER (ORDER BY orders_dates NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         AS running_total_daily_sales
FROM d
