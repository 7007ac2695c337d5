WITH standard (column_name, aliases) AS (VALUES
    ('animal_id', ['animal_id', 'animalid']),
    ('name', ['name', 'animal_name']),
    ('animal_type', ['animal_type', 'animaltype', 'type']),
    ('breed', ['breed']),
    ('color', ['color']),
    ('sex_upon_intake', ['sex_upon_intake', 'sex_upon_outcome', 'sex']),
    ('age_upon_intake', ['age_upon_intake', 'age_upon_outcome', 'age']),
    ('intake_datetime', ['datetime_intake', 'intake_datetime', 'datetime', 'date_time']),
    ('outcome_datetime', ['datetime_outcome', 'outcome_datetime']),
    ('intake_type', ['intake_type']),
    ('intake_condition', ['intake_condition']),
    ('outcome_type', ['outcome_type']),
    ('outcome_subtype', ['outcome_subtype'])
), headers AS (
    SELECT * FROM {{file_cells}} WHERE record_index = 0
), wanted AS (
    SELECT file_id, unnest((SELECT list(standard) FROM standard), max_depth := 2)
    FROM (SELECT DISTINCT file_id FROM headers)
)
SELECT wanted.file_id, column_name, cell AS source_header, field_position
FROM wanted LEFT JOIN headers ON headers.file_id = wanted.file_id AND list_contains(aliases, normalized)
QUALIFY row_number() OVER (
    PARTITION BY wanted.file_id, column_name ORDER BY list_position(aliases, normalized), field_position) = 1
