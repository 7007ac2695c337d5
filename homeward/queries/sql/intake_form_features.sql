WITH complete AS (
    SELECT *, lower(regexp_replace(selected_breed, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) AS lowered,
        age_value::BIGINT * CASE age_unit WHEN 'weeks' THEN 7 WHEN 'months' THEN 30 WHEN 'years' THEN 365 ELSE 1 END
            AS age_in_days
    FROM intake_forms
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT form_id, animal_type,
    if(lower(animal_type) = 'cat', 'Cat', coalesce((
        SELECT arg_min(breed_group, rule_no) FROM breed_keywords
        WHERE taxonomy = 'form' AND if(whole_text, lowered = keyword, contains(lowered, keyword))
    ), 'Other')) AS breed_group,
    contains(lowered, 'mix')::INT AS is_mix, color_primary, sex_upon_intake,
    CASE WHEN age_in_days < 180 THEN 'baby' WHEN age_in_days < 730 THEN 'young' WHEN age_in_days < 2920 THEN 'adult'
        ELSE 'senior' END AS age_bucket,
    age_in_days, (has_name_label = 'Yes')::INT AS has_name, (age_in_days < 180)::INT AS is_puppy_kitten,
    (age_in_days >= 2920)::INT AS is_senior, intake_type, intake_condition,
    year(intake_date)::INT AS intake_year, month(intake_date)::INT AS intake_month, day(intake_date)::INT AS intake_day,
    (isodow(intake_date) - 1)::INT AS intake_dayofweek, (isodow(intake_date) > 5)::INT AS intake_is_weekend,
    (intake_month BETWEEN 6 AND 8)::INT AS is_summer, (intake_month >= 11)::INT AS is_holiday_season, days_window
FROM complete
