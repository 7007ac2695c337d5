WITH waits AS (
    SELECT coalesce(list(length_of_stay_days), []) AS days FROM {{staging_table}}
    WHERE is_adopted AND length_of_stay_days IS NOT NULL
)
SELECT window_days, len(days) AS row_count, len(list_filter(days, lambda wait: wait <= window_days)) AS positive_rows,
    row_count - positive_rows AS negative_rows,
    CASE WHEN row_count = 0 THEN 'empty' WHEN positive_rows < 2 OR negative_rows < 2 THEN 'too_few'
        ELSE 'ready' END AS verdict
FROM (SELECT days, unnest([7, 14, 30, 60]) AS window_days FROM waits)
