SELECT animal_type, count(*) FILTER (isfinite(time_in_shelter_days)) AS stay_count,
    median(time_in_shelter_days) FILTER (isfinite(time_in_shelter_days)) AS median_days
FROM {{exploration_features}}
GROUP BY 1
