-- load_riders: reference result in DuckDB SQL over views named after the tables.
SELECT * FROM riders
WHERE delivery_person_id IN (SELECT delivery_person_id FROM riders WHERE delivery_person_id IS NOT NULL GROUP BY delivery_person_id HAVING count(*) = 1)
