-- load_deliveries: reference result in DuckDB SQL over views named after the tables.
SELECT * FROM deliveries
WHERE delivery_id IN (SELECT delivery_id FROM deliveries WHERE delivery_id IS NOT NULL GROUP BY delivery_id HAVING count(*) = 1)
