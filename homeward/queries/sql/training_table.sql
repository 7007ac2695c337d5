SELECT * EXCLUDE (is_adopted, length_of_stay_days), length_of_stay_days AS target_days_to_adoption,
    (length_of_stay_days <= 7)::INT AS target_adopted_within_7_days,
    (length_of_stay_days <= 14)::INT AS target_adopted_within_14_days,
    (length_of_stay_days <= 30)::INT AS target_adopted_within_30_days,
    (length_of_stay_days <= 60)::INT AS target_adopted_within_60_days
FROM {{stay_features}}
WHERE is_adopted AND length_of_stay_days IS NOT NULL
