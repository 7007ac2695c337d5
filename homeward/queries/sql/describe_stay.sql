SELECT count(*) AS stay_count, avg(wait) AS mean_days, stddev_samp(wait) AS std_days, min(wait) AS min_days,
    quantile_cont(wait, 0.25) AS q1_days, median(wait) AS median_days, quantile_cont(wait, 0.75) AS q3_days,
    max(wait) AS max_days
FROM (SELECT time_in_shelter_days AS wait FROM shelter_stays WHERE outcome_type = 'Adoption')
WHERE isfinite(wait)
