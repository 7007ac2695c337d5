-- The nine checks for each delivery in "deliveries", on its rows in "checked".
WITH counted AS (
    SELECT delivery, check_name, count(*) FILTER (is_bad) AS bad_rows FROM {{row_checks}} GROUP BY ALL
    UNION ALL
    SELECT delivery, 'staging.pet_features has rows', 1 FROM deliveries ANTI JOIN checked USING (delivery)
), expected AS (
    SELECT delivery, unnest([
        'staging.pet_features has rows', 'animal_type is not null', 'outcome_type is not null',
        'animal_type contains only expected values', 'length_of_stay_days is not negative',
        'outcome_datetime is not earlier than intake_datetime', 'is_adopted matches outcome_type',
        'is_transferred matches outcome_type', 'is_died_or_euthanized matches outcome_type']) AS check_name
    FROM deliveries
)
SELECT delivery, check_name, coalesce(counted.bad_rows, 0) AS bad_rows,
    if(check_name = 'outcome_type is not null', 'warning', 'error') AS severity,
    coalesce(counted.bad_rows, 0) <= if(severity = 'warning', 25, 0) AS passed,
    CASE WHEN passed THEN 'PASS' WHEN severity = 'warning' THEN 'WARN' ELSE 'FAIL' END AS status
FROM expected LEFT JOIN counted USING (delivery, check_name)
