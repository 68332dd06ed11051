-- data_quality_summary: reference result in DuckDB SQL over views named after the tables.
WITH p AS (
  SELECT 'customers' AS table_name, 'customer_id' AS column_name, count(*) AS total_rows, count(*) - count(customer_id) AS null_rows FROM customers
  UNION ALL SELECT 'customers' AS table_name, 'name' AS column_name, count(*) AS total_rows, count(*) - count(name) AS null_rows FROM customers
  UNION ALL SELECT 'customers' AS table_name, 'email' AS column_name, count(*) AS total_rows, count(*) - count(email) AS null_rows FROM customers
  UNION ALL SELECT 'customers' AS table_name, 'phone' AS column_name, count(*) AS total_rows, count(*) - count(phone) AS null_rows FROM customers
  UNION ALL SELECT 'customers' AS table_name, 'location' AS column_name, count(*) AS total_rows, count(*) - count(location) AS null_rows FROM customers
  UNION ALL SELECT 'customers' AS table_name, 'total_orders' AS column_name, count(*) AS total_rows, count(*) - count(total_orders) AS null_rows FROM customers
  UNION ALL SELECT 'customers' AS table_name, 'average_rating' AS column_name, count(*) AS total_rows, count(*) - count(average_rating) AS null_rows FROM customers
  UNION ALL SELECT 'restaurants' AS table_name, 'restaurant_id' AS column_name, count(*) AS total_rows, count(*) - count(restaurant_id) AS null_rows FROM restaurants
  UNION ALL SELECT 'restaurants' AS table_name, 'name' AS column_name, count(*) AS total_rows, count(*) - count(name) AS null_rows FROM restaurants
  UNION ALL SELECT 'restaurants' AS table_name, 'cuisine_type' AS column_name, count(*) AS total_rows, count(*) - count(cuisine_type) AS null_rows FROM restaurants
  UNION ALL SELECT 'restaurants' AS table_name, 'owner_name' AS column_name, count(*) AS total_rows, count(*) - count(owner_name) AS null_rows FROM restaurants
  UNION ALL SELECT 'restaurants' AS table_name, 'average_delivery_time' AS column_name, count(*) AS total_rows, count(*) - count(average_delivery_time) AS null_rows FROM restaurants
  UNION ALL SELECT 'restaurants' AS table_name, 'rating' AS column_name, count(*) AS total_rows, count(*) - count(rating) AS null_rows FROM restaurants
  UNION ALL SELECT 'restaurants' AS table_name, 'total_orders' AS column_name, count(*) AS total_rows, count(*) - count(total_orders) AS null_rows FROM restaurants
  UNION ALL SELECT 'riders' AS table_name, 'delivery_person_id' AS column_name, count(*) AS total_rows, count(*) - count(delivery_person_id) AS null_rows FROM riders
  UNION ALL SELECT 'riders' AS table_name, 'name' AS column_name, count(*) AS total_rows, count(*) - count(name) AS null_rows FROM riders
  UNION ALL SELECT 'riders' AS table_name, 'contact_number' AS column_name, count(*) AS total_rows, count(*) - count(contact_number) AS null_rows FROM riders
  UNION ALL SELECT 'riders' AS table_name, 'vehicle_type' AS column_name, count(*) AS total_rows, count(*) - count(vehicle_type) AS null_rows FROM riders
  UNION ALL SELECT 'riders' AS table_name, 'total_deliveries' AS column_name, count(*) AS total_rows, count(*) - count(total_deliveries) AS null_rows FROM riders
  UNION ALL SELECT 'riders' AS table_name, 'average_rating' AS column_name, count(*) AS total_rows, count(*) - count(average_rating) AS null_rows FROM riders
  UNION ALL SELECT 'riders' AS table_name, 'location' AS column_name, count(*) AS total_rows, count(*) - count(location) AS null_rows FROM riders
  UNION ALL SELECT 'food_orders' AS table_name, 'order_id' AS column_name, count(*) AS total_rows, count(*) - count(order_id) AS null_rows FROM food_orders
  UNION ALL SELECT 'food_orders' AS table_name, 'customer_id' AS column_name, count(*) AS total_rows, count(*) - count(customer_id) AS null_rows FROM food_orders
  UNION ALL SELECT 'food_orders' AS table_name, 'restaurant_id' AS column_name, count(*) AS total_rows, count(*) - count(restaurant_id) AS null_rows FROM food_orders
  UNION ALL SELECT 'food_orders' AS table_name, 'order_date' AS column_name, count(*) AS total_rows, count(*) - count(order_date) AS null_rows FROM food_orders
  UNION ALL SELECT 'food_orders' AS table_name, 'status' AS column_name, count(*) AS total_rows, count(*) - count(status) AS null_rows FROM food_orders
  UNION ALL SELECT 'food_orders' AS table_name, 'total_amount' AS column_name, count(*) AS total_rows, count(*) - count(total_amount) AS null_rows FROM food_orders
  UNION ALL SELECT 'food_orders' AS table_name, 'payment_mode' AS column_name, count(*) AS total_rows, count(*) - count(payment_mode) AS null_rows FROM food_orders
  UNION ALL SELECT 'deliveries' AS table_name, 'delivery_id' AS column_name, count(*) AS total_rows, count(*) - count(delivery_id) AS null_rows FROM deliveries
  UNION ALL SELECT 'deliveries' AS table_name, 'order_id' AS column_name, count(*) AS total_rows, count(*) - count(order_id) AS null_rows FROM deliveries
  UNION ALL SELECT 'deliveries' AS table_name, 'delivery_person_id' AS column_name, count(*) AS total_rows, count(*) - count(delivery_person_id) AS null_rows FROM deliveries
  UNION ALL SELECT 'deliveries' AS table_name, 'delivery_status' AS column_name, count(*) AS total_rows, count(*) - count(delivery_status) AS null_rows FROM deliveries
  UNION ALL SELECT 'deliveries' AS table_name, 'delivery_time' AS column_name, count(*) AS total_rows, count(*) - count(delivery_time) AS null_rows FROM deliveries
  UNION ALL SELECT 'deliveries' AS table_name, 'estimated_time' AS column_name, count(*) AS total_rows, count(*) - count(estimated_time) AS null_rows FROM deliveries
  UNION ALL SELECT 'deliveries' AS table_name, 'delivery_fee' AS column_name, count(*) AS total_rows, count(*) - count(delivery_fee) AS null_rows FROM deliveries
  UNION ALL SELECT 'deliveries' AS table_name, 'distance' AS column_name, count(*) AS total_rows, count(*) - count(distance) AS null_rows FROM deliveries
  UNION ALL SELECT 'deliveries' AS table_name, 'vehicle_type' AS column_name, count(*) AS total_rows, count(*) - count(vehicle_type) AS null_rows FROM deliveries
)
SELECT table_name, column_name, total_rows, null_rows, CASE WHEN total_rows = 0 THEN NULL ELSE CAST((2 * (null_rows) * 10000 + (total_rows)) // (2 * (total_rows)) AS DOUBLE) / 100 END AS null_pct FROM p
