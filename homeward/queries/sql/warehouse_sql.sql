SELECT outcome_year, animal_type, breed, count(*) AS total_pets, count(*) FILTER (is_adopted) AS adopted_count,
    (20000 * count(*) FILTER (is_adopted) + count(*)) // (2 * count(*)) / 10000 AS adoption_rate,
    any_value(overall.adoption_rate) AS overall_adoption_rate,
    rank() OVER (PARTITION BY outcome_year, animal_type ORDER BY count(*) FILTER (is_adopted) DESC) AS adoption_rank
FROM {{staging_table}} JOIN {{breed_adoption_summary}} overall USING (animal_type, breed)
WHERE outcome_year IS NOT NULL
GROUP BY 1, 2, 3
