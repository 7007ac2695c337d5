SELECT record_no, animal_id, animal_name, animal_type, breed, color, sex_upon_intake, age_upon_intake, intake_datetime,
    outcome_datetime, intake_type, intake_condition, outcome_type, outcome_subtype, change_id AS last_change_id
FROM (SELECT *, false AS is_delete FROM shelter_stays UNION ALL BY NAME SELECT * FROM stay_updates)
QUALIFY row_number() OVER (PARTITION BY record_no ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
    AND NOT is_delete
