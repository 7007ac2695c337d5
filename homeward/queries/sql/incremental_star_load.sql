-- A member's generation is that of the first load that needs it, and earlier generations get the lower keys.
WITH loads AS (
    SELECT 0 AS load_no, * FROM {{staged_stays}} UNION ALL SELECT 1, * FROM {{staged_after_changes}}
), generations AS (
    SELECT *, min(load_no) OVER (PARTITION BY animal_type, sex_upon_intake, age_bucket) AS animal_generation,
        min(if(breed IS NULL, 2, load_no)) OVER (PARTITION BY breed) AS breed_generation,
        min(if(outcome_datetime IS NULL, 2, load_no)) OVER (PARTITION BY outcome_datetime::DATE) AS time_generation
    FROM loads
)
SELECT record_no,
    dense_rank() OVER (ORDER BY animal_generation, animal_type, sex_upon_intake NULLS LAST, age_bucket NULLS LAST)
        AS animal_key,
    if(breed IS NULL, NULL, dense_rank() OVER (ORDER BY breed_generation, breed)) AS breed_key,
    if(outcome_datetime IS NULL, NULL, dense_rank() OVER (ORDER BY time_generation, outcome_datetime::DATE))
        AS time_key,
    outcome_type, length_of_stay_days
FROM generations
QUALIFY load_no = 1
