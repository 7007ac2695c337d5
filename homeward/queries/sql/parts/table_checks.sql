-- The nine checks on the whole relation "staged".
WITH deliveries AS (SELECT 1 AS delivery), checked AS (SELECT 1 AS delivery, * FROM staged)
SELECT * EXCLUDE (delivery) FROM {{delivery_checks}}
