SELECT *, rank() OVER (ORDER BY adoption_rate DESC) AS rate_rank
FROM (
    SELECT animal_type, breed, count(*) AS total_pets, count(*) FILTER (is_adopted) AS adopted_count,
        (20000 * adopted_count + total_pets) // (2 * total_pets) / 10000 AS adoption_rate,
        (200 * sum(length_of_stay_days) + count(length_of_stay_days)) // (2 * count(length_of_stay_days)) / 100
            AS avg_length_of_stay_days
    FROM {{staging_table}}
    WHERE breed IS NOT NULL
    GROUP BY 1, 2
    HAVING count(*) >= 20
)
