SELECT 'adoptions-by-month' AS chart, printf('%d-%02d', outcome_year, outcome_month) AS "label",
    total_adoptions::DOUBLE AS "value", row_position AS "position"
FROM {{adoptions_by_month}}
UNION ALL
SELECT 'outcomes-by-animal', animal_type || ': ' || coalesce(outcome_type, 'no outcome'), total, total_rank
FROM {{outcomes_by_animal}}
UNION ALL
SELECT 'top-breeds', breed, adoption_count, row_position FROM {{top_breeds}}
UNION ALL
SELECT 'avg-stay-by-animal', animal_type, avg_stay_days, stay_rank FROM {{avg_stay_by_animal}}
