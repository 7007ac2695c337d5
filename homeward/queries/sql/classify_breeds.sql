WITH counted AS (
    SELECT animal_type, breed_clean, count(*) AS stays,
        CASE WHEN lower(breed_clean) = 'unknown' THEN 'Unknown' WHEN animal_type = 'Cat' THEN 'Cat' END AS settled
    FROM {{staging_table}} staged
    JOIN {{normalize_breeds}} spellings ON spellings.breed = coalesce(staged.breed, 'Unknown')
    GROUP BY 1, 2
)
SELECT animal_type, breed_clean, coalesce(settled, arg_min(breed_group, rule_no), 'Other') AS breed_group,
    min(rule_no) AS rule_no, stays
FROM counted LEFT JOIN breed_keywords ON settled IS NULL AND taxonomy = 'training'
    AND if(whole_text, lower(breed_clean) = keyword, contains(lower(breed_clean), keyword))
GROUP BY animal_type, breed_clean, settled, stays
