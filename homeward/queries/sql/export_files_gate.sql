WITH deliveries AS (SELECT DISTINCT file_id AS delivery FROM {{file_cells}}),
checked AS (SELECT file_id AS delivery, * FROM {{export_files_staging}}),
results AS (
    SELECT delivery AS file_id, (SELECT count(*) FROM checked WHERE checked.delivery = checks.delivery) AS staged_rows,
        count(*) FILTER (status = 'FAIL')::INT AS fail_count, count(*) FILTER (status = 'WARN')::INT AS warn_count
    FROM {{delivery_checks}} checks
    GROUP BY delivery
)
SELECT file_id, file_name,
    CASE WHEN fail_count = 0 THEN 'passed' WHEN fail_count > 0 THEN 'failed' ELSE 'rejected' END AS verdict,
    staged_rows, fail_count, warn_count
FROM export_files LEFT JOIN results USING (file_id)
