SELECT outcome_year, outcome_month, count(*) AS total_adoptions,
    row_number() OVER (ORDER BY outcome_year, outcome_month)::INT AS row_position
FROM {{star_schema}} JOIN {{dim_time}} USING (time_key)
WHERE outcome_type = 'Adoption'
GROUP BY 1, 2
