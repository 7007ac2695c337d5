SELECT animal_type, coalesce(age_bucket, 'Unknown') AS age_bucket, window_days, count(*) AS stays,
    count(*) FILTER (is_adopted) AS adopted,
    count(*) FILTER (is_adopted AND length_of_stay_days <= window_days) AS adopted_within,
    adopted_within / stays AS share_of_all, adopted_within / nullif(adopted, 0) AS share_of_adopted
FROM (SELECT *, unnest([7, 14, 30, 60]) AS window_days FROM {{staging_table}})
WHERE length_of_stay_days IS NOT NULL
GROUP BY 1, 2, 3
