WITH checked AS (SELECT batch_id AS delivery, * FROM affiliate_stays),
deliveries AS (SELECT DISTINCT delivery FROM checked)
SELECT * RENAME (delivery AS batch_id) FROM {{delivery_checks}}
