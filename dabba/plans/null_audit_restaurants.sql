-- null_audit_restaurants: reference result in DuckDB SQL over views named after the tables.
SELECT * FROM restaurants WHERE name IS NULL OR cuisine_type IS NULL OR owner_name IS NULL OR average_delivery_time IS NULL OR rating IS NULL OR total_orders IS NULL
