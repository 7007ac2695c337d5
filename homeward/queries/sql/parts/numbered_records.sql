-- The relation "export", in the main export's layout, as records ready for staging.
SELECT {'source_row_id': row_number() OVER (ORDER BY record_no), 'record_no': record_no} AS ids,
    []::VARCHAR[] AS absent, animal_id, animal_name AS name, animal_type, breed, color, sex_upon_intake,
    age_upon_intake, intake_datetime, outcome_datetime, intake_type, intake_condition, outcome_type, outcome_subtype
FROM "export"
