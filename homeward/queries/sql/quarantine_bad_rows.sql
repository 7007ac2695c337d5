WITH checked AS (SELECT *, row_number() OVER () AS row_no FROM affiliate_stays)
SELECT batch_id, source_row_id, animal_type, outcome_type, length_of_stay_days,
    string_agg(check_name, '; ' ORDER BY check_name) AS failed_checks, count(*)::INT AS failed_count
FROM {{row_checks}}
WHERE is_bad AND check_name <> 'outcome_type is not null'
GROUP BY row_no, 1, 2, 3, 4, 5
