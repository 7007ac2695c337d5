SELECT *, rank() OVER (ORDER BY avg_stay_days DESC NULLS FIRST)::INT AS stay_rank
FROM (
    SELECT animal_type,
        (200 * sum(length_of_stay_days) + count(length_of_stay_days)) // (2 * count(length_of_stay_days)) / 100
            AS avg_stay_days
    FROM {{star_schema}} JOIN {{dim_animal}} USING (animal_key)
    GROUP BY 1
)
