-- restaurant_recommendations: reference result in DuckDB SQL over views named after the tables.
WITH known AS (
  SELECT o.customer_id, o.restaurant_id, lower(trim(r.cuisine_type)) AS cuisine, o.status
  FROM food_orders o JOIN customers c ON c.customer_id = o.customer_id JOIN restaurants r ON r.restaurant_id = o.restaurant_id
  WHERE r.cuisine_type IS NOT NULL),
popular AS (SELECT cuisine, restaurant_id, count(DISTINCT customer_id) AS fans FROM known WHERE status = 'Delivered' GROUP BY ALL),
taste AS (SELECT customer_id, cuisine, count(*) AS n FROM known WHERE status = 'Delivered' GROUP BY ALL),
favourite AS (SELECT DISTINCT ON (customer_id) customer_id, cuisine FROM taste ORDER BY customer_id, n DESC, cuisine),
offers AS (
  SELECT f.customer_id, row_number() OVER (PARTITION BY f.customer_id ORDER BY p.fans DESC, p.restaurant_id) AS position,
         p.restaurant_id, f.cuisine, p.fans
  FROM favourite f JOIN popular p ON p.cuisine = f.cuisine
  WHERE NOT EXISTS (FROM known k WHERE k.customer_id = f.customer_id AND k.restaurant_id = p.restaurant_id))
SELECT * FROM offers WHERE position <= 5
