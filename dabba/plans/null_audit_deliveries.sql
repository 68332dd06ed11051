-- null_audit_deliveries: reference result in DuckDB SQL over views named after the tables.
SELECT * FROM deliveries WHERE delivery_status IS NULL OR delivery_fee IS NULL OR delivery_time IS NULL OR distance IS NULL OR vehicle_type IS NULL
