SELECT source_row_id, animal_type, breed_group, color_primary, sex_upon_intake, age_bucket, intake_type,
    intake_condition, age_in_days, has_name, is_mix, is_puppy_kitten, is_senior, intake_year, intake_month, intake_day,
    intake_dayofweek, intake_is_weekend, is_summer, is_holiday_season
FROM (
    WITH features AS {{stay_features}}, numbers AS (
        SELECT source_row_id, is_adopted AND length_of_stay_days IS NOT NULL AS trains, age_in_days, has_name, is_mix,
            is_puppy_kitten, is_senior, intake_year, intake_month, intake_day, intake_dayofweek, intake_is_weekend,
            is_summer, is_holiday_season
        FROM features
    ), filled AS (
        SELECT source_row_id, coalesce(COLUMNS(* EXCLUDE (source_row_id, trains))::DOUBLE,
            median(COLUMNS(* EXCLUDE (source_row_id, trains))::DOUBLE) FILTER (trains) OVER ())
        FROM numbers
    )
    SELECT filled.*, animal_type, breed_group, color_primary, sex_upon_intake, age_bucket, intake_type, intake_condition
    FROM filled JOIN features USING (source_row_id)
)
