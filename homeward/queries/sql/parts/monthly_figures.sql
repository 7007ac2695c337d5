-- The monthly mart of the relation "staged". Adding half the divisor before a whole division rounds half up.
SELECT outcome_year, outcome_month, animal_type, count(*) AS total_pets,
    count(*) FILTER (is_adopted) AS adopted_count,
    count(*) FILTER (is_transferred) AS transferred_count,
    count(*) FILTER (is_died_or_euthanized) AS died_or_euthanized_count,
    (200 * sum(length_of_stay_days) + count(length_of_stay_days)) // (2 * count(length_of_stay_days)) / 100
        AS avg_length_of_stay_days,
    (20000 * adopted_count + total_pets) // (2 * total_pets) / 10000 AS adoption_rate,
    (20000 * transferred_count + total_pets) // (2 * total_pets) / 10000 AS transfer_rate,
    (20000 * died_or_euthanized_count + total_pets) // (2 * total_pets) / 10000 AS died_or_euthanized_rate
FROM staged
WHERE outcome_datetime IS NOT NULL
GROUP BY 1, 2, 3
