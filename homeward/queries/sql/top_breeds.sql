SELECT breed, count(*) AS adoption_count, row_number() OVER (ORDER BY count(*) DESC, breed)::INT AS row_position
FROM {{star_schema}} JOIN {{dim_breed}} USING (breed_key)
WHERE outcome_type = 'Adoption'
GROUP BY 1
QUALIFY row_position <= 10
