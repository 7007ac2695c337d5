-- Every staged stay with the features of the training table.
WITH filled AS (
    SELECT * REPLACE (coalesce(breed, 'Unknown') AS breed, coalesce(color, 'Unknown') AS color) FROM {{staging_table}}
), coats AS (SELECT DISTINCT color FROM filled)
SELECT source_row_id, animal_type, breed, breed_clean, breed_group, (breed ILIKE '%mix%')::INT AS is_mix,
    color, color_primary, coalesce(sex_upon_intake, 'Unknown') AS sex_upon_intake, age_upon_intake, age_in_days,
    coalesce(age_bucket, 'Unknown') AS age_bucket, has_name::INT AS has_name,
    coalesce(intake_type, 'Unknown') AS intake_type, coalesce(intake_condition, 'Unknown') AS intake_condition,
    intake_year, intake_month, intake_day, intake_dayofweek, intake_is_weekend::INT AS intake_is_weekend,
    if(age_in_days < 180, 1, 0) AS is_puppy_kitten, if(age_in_days >= 2920, 1, 0) AS is_senior,
    if(intake_month BETWEEN 6 AND 8, 1, 0) AS is_summer, if(intake_month >= 11, 1, 0) AS is_holiday_season,
    is_adopted, length_of_stay_days
FROM filled
JOIN {{normalize_breeds}} USING (breed)
JOIN {{classify_breeds}} USING (animal_type, breed_clean)
JOIN {{color_groups}} USING (color)
