SELECT row_number() OVER (ORDER BY record_no)::INT AS row_position, record_no, animal_id, animal_name, animal_type,
    breed, color, sex_upon_intake, age_upon_intake, intake_datetime, outcome_datetime, intake_type, intake_condition,
    outcome_type, outcome_subtype
FROM shelter_stays
QUALIFY row_position <= 5
