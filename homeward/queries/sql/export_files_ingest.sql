WITH picked AS (
    SELECT file_id, record_index,
        map_from_entries(list((column_name, cell_value)) FILTER (column_name IS NOT NULL)) AS cells
    FROM {{file_cells}} LEFT JOIN {{export_header_mapping}} USING (file_id, field_position)
    WHERE record_index > 0
    GROUP BY 1, 2
)
SELECT file_id, record_index, cells['animal_id'] AS animal_id, cells['name'] AS name,
    cells['animal_type'] AS animal_type, cells['breed'] AS breed, cells['color'] AS color,
    cells['sex_upon_intake'] AS sex_upon_intake, cells['age_upon_intake'] AS age_upon_intake,
    cells['intake_datetime'] AS intake_datetime, cells['outcome_datetime'] AS outcome_datetime,
    cells['intake_type'] AS intake_type, cells['intake_condition'] AS intake_condition,
    cells['outcome_type'] AS outcome_type, cells['outcome_subtype'] AS outcome_subtype
FROM picked
