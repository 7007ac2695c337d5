SELECT grouping(outcome_year, animal_type, age_bucket)::INT AS rolled_up, outcome_year, animal_type, age_bucket,
    count(*) AS total_pets, count(*) FILTER (is_adopted) AS adopted_count,
    (20000 * adopted_count + total_pets) // (2 * total_pets) / 10000 AS adoption_rate,
    (200 * sum(length_of_stay_days) + count(length_of_stay_days)) // (2 * count(length_of_stay_days)) / 100
        AS avg_length_of_stay_days
FROM {{star_schema}} JOIN {{dim_animal}} USING (animal_key) JOIN {{dim_time}} USING (time_key)
GROUP BY CUBE (outcome_year, animal_type, age_bucket)
HAVING count(*) > 0
