SELECT column_name, column_value, count(*) AS row_count,
    rank() OVER (PARTITION BY column_name ORDER BY count(*) DESC)::INT AS count_rank
FROM (
    SELECT 'animal_type' AS column_name, animal_type AS column_value FROM shelter_stays WHERE outcome_type = 'Adoption'
    UNION ALL
    SELECT unnest(['sex_upon_intake', 'sex']), unnest([sex_upon_intake, sex])
    FROM {{exploration_features}} JOIN shelter_stays USING (record_no)
)
WHERE column_value IS NOT NULL
GROUP BY 1, 2
