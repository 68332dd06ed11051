-- null_audit_customers: reference result in DuckDB SQL over views named after the tables.
SELECT * FROM customers WHERE customer_id IS NULL OR name IS NULL OR email IS NULL OR phone IS NULL OR location IS NULL OR total_orders IS NULL OR average_rating IS NULL
