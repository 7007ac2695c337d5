SELECT animal_type, breed_group, color_primary, count(*) AS total_pets, count(*) FILTER (is_adopted) AS adopted_count,
    (20000 * adopted_count + total_pets) // (2 * total_pets) / 10000 AS adoption_rate,
    median(length_of_stay_days::DOUBLE) FILTER (is_adopted) AS median_days_to_adoption
FROM {{stay_features}}
GROUP BY 1, 2, 3
