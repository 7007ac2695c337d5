SELECT file_id, field_position, any_value(normalized) FILTER (record_index = 0) AS header,
    any_value(records) AS record_count, count(filled) AS filled_count,
    CASE WHEN count(filled) = 0 THEN 'empty'
        WHEN bool_and(lower(filled) IN ('true', 'false')) THEN 'boolean'
        WHEN bool_and(regexp_full_match(filled, '[+-]?\d{1,18}')) THEN 'integer'
        WHEN bool_and(regexp_full_match(filled, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
        ELSE 'string' END AS inferred_type
FROM (
    SELECT *, if(record_index > 0, cell_value, NULL) AS filled, max(record_index) OVER (PARTITION BY file_id) AS records
    FROM {{file_cells}}
)
GROUP BY 1, 2
