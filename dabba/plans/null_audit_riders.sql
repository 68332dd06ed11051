-- null_audit_riders: reference result in DuckDB SQL over views named after the tables.
SELECT * FROM riders WHERE name IS NULL OR contact_number IS NULL OR vehicle_type IS NULL OR total_deliveries IS NULL OR average_rating IS NULL OR location IS NULL
