-- referential_integrity_audit: reference result in DuckDB SQL over views named after the tables.
SELECT 'food_orders.customer_id -> customers' AS relationship, count(*) AS checked_rows, count(*) FILTER (WHERE v IS NULL) AS null_refs, count(*) FILTER (WHERE dangling) AS dangling_refs, min(v) FILTER (WHERE dangling) AS sample_value FROM (SELECT customer_id AS v, customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) AS dangling FROM food_orders)
UNION ALL
SELECT 'food_orders.restaurant_id -> restaurants' AS relationship, count(*) AS checked_rows, count(*) FILTER (WHERE v IS NULL) AS null_refs, count(*) FILTER (WHERE dangling) AS dangling_refs, min(v) FILTER (WHERE dangling) AS sample_value FROM (SELECT restaurant_id AS v, restaurant_id IS NOT NULL AND restaurant_id NOT IN (SELECT restaurant_id FROM restaurants WHERE restaurant_id IS NOT NULL) AS dangling FROM food_orders)
UNION ALL
SELECT 'deliveries.order_id -> food_orders' AS relationship, count(*) AS checked_rows, count(*) FILTER (WHERE v IS NULL) AS null_refs, count(*) FILTER (WHERE dangling) AS dangling_refs, min(v) FILTER (WHERE dangling) AS sample_value FROM (SELECT order_id AS v, order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM food_orders WHERE order_id IS NOT NULL) AS dangling FROM deliveries)
UNION ALL
SELECT 'deliveries.delivery_person_id -> riders' AS relationship, count(*) AS checked_rows, count(*) FILTER (WHERE v IS NULL) AS null_refs, count(*) FILTER (WHERE dangling) AS dangling_refs, min(v) FILTER (WHERE dangling) AS sample_value FROM (SELECT delivery_person_id AS v, delivery_person_id IS NOT NULL AND delivery_person_id NOT IN (SELECT delivery_person_id FROM riders WHERE delivery_person_id IS NOT NULL) AS dangling FROM deliveries)
