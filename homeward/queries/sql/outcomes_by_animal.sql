SELECT animal_type, outcome_type, count(*) AS total, rank() OVER (ORDER BY count(*) DESC)::INT AS total_rank
FROM {{star_schema}} JOIN {{dim_animal}} USING (animal_key)
GROUP BY 1, 2
