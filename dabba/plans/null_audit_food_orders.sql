-- null_audit_food_orders: reference result in DuckDB SQL over views named after the tables.
SELECT * FROM food_orders WHERE order_date IS NULL OR status IS NULL OR total_amount IS NULL OR payment_mode IS NULL
