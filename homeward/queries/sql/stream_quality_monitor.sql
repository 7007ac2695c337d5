WITH changes AS (SELECT DISTINCT * FROM stay_updates),
"export" AS (SELECT * REPLACE (change_id AS record_no) FROM changes WHERE NOT is_delete)
SELECT changed_at::DATE AS change_date, count(*) AS changes, count(*) FILTER (is_delete) AS deletes,
    count(*) FILTER (NOT is_delete) - count(staged.record_no) AS out_of_scope,
    count(staged.record_no) - count(staged.outcome_type) AS null_outcomes,
    count(*) FILTER (staged.outcome_datetime < staged.intake_datetime) AS backwards_times,
    CASE WHEN backwards_times > 0 THEN 'FAIL' WHEN null_outcomes > 25 THEN 'WARN' ELSE 'PASS' END AS status
FROM changes LEFT JOIN {{staged_export}} staged ON staged.record_no = changes.change_id
GROUP BY 1
