SELECT source_row_id, animal_type, sex_upon_intake, age_bucket, breed, outcome_datetime::DATE AS full_date,
    outcome_is_weekend, outcome_type, length_of_stay_days, is_adopted
FROM {{staging_table}}
WHERE breed IS NOT NULL AND outcome_datetime IS NOT NULL
