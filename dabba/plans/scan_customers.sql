-- scan_customers: reference result in DuckDB SQL over views named after the tables.
SELECT * FROM customers
