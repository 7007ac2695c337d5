-- The row of nulls gives the numbers their slots even if the training table is empty.
WITH inputs AS (SELECT * FROM {{training_table}} UNION ALL BY NAME SELECT NULL AS source_row_id)
SELECT (row_number() OVER (ORDER BY feature_no, level) - 1)::INT AS slot, feature, level, fill_value
FROM (
    SELECT DISTINCT feature_no, feature, level, NULL::DOUBLE AS fill_value FROM {{category_cells}}
    WHERE source_row_id IS NOT NULL
    UNION ALL
    SELECT feature_no, feature, NULL, median(amount) FROM {{number_cells}} GROUP BY 1, 2
)
