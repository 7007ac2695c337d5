WITH layout AS {{feature_layout}}, inputs AS (SELECT * FROM {{validate_requests}} WHERE status = 'ok')
SELECT request_id, slot, feature, 1::DOUBLE AS slot_value FROM {{category_cells}} JOIN layout USING (feature, level)
UNION ALL
SELECT request_id, slot, feature, amount FROM {{number_cells}} JOIN layout USING (feature) WHERE amount <> 0
