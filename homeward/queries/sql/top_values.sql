SELECT column_name, column_value, count(*) AS row_count,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, column_value)::INT AS row_position
FROM (
    SELECT unnest(['breed', 'primary_breed']) AS column_name, unnest([breed, primary_breed]) AS column_value
    FROM {{exploration_features}} JOIN shelter_stays USING (record_no)
)
WHERE column_value IS NOT NULL
GROUP BY 1, 2
QUALIFY row_position <= 10
