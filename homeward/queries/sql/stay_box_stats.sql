WITH waits AS (
    SELECT animal_type, time_in_shelter_days AS wait FROM {{exploration_features}} WHERE isfinite(time_in_shelter_days)
), boxes AS (
    SELECT animal_type, quantile_cont(wait, 0.25) AS q1_days, median(wait) AS median_days,
        quantile_cont(wait, 0.75) AS q3_days,
        q1_days - 1.5 * (q3_days - q1_days) AS low_fence, q3_days + 1.5 * (q3_days - q1_days) AS high_fence
    FROM waits
    GROUP BY 1
)
SELECT animal_type, count(*) AS stay_count, q1_days, median_days, q3_days,
    least(q1_days, min(wait) FILTER (wait >= low_fence)) AS whisker_low,
    greatest(q3_days, max(wait) FILTER (wait <= high_fence)) AS whisker_high,
    count(*) FILTER (wait NOT BETWEEN low_fence AND high_fence) AS outlier_count
FROM waits JOIN boxes USING (animal_type)
GROUP BY animal_type, q1_days, median_days, q3_days
