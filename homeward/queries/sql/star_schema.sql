SELECT source_row_id,
    dense_rank() OVER (ORDER BY animal_type, sex_upon_intake NULLS LAST, age_bucket NULLS LAST) AS animal_key,
    if(breed IS NULL, NULL, dense_rank() OVER (ORDER BY breed NULLS LAST)) AS breed_key,
    if(outcome_datetime IS NULL, NULL, dense_rank() OVER (ORDER BY outcome_datetime::DATE NULLS LAST)) AS time_key,
    intake_datetime, outcome_datetime, intake_type, intake_condition, outcome_type, outcome_subtype,
    length_of_stay_days, is_adopted, is_transferred, is_died_or_euthanized
FROM {{staging_table}}
