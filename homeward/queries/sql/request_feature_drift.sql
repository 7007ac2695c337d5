WITH inputs AS (
    SELECT * FROM {{training_table}} UNION ALL BY NAME SELECT * FROM {{validate_requests}} WHERE status = 'ok'
)
SELECT feature, level, count(source_row_id) AS training_rows, count(request_id) AS request_rows,
    training_rows / (SELECT nullif(count(source_row_id), 0) FROM inputs) AS training_share,
    request_rows / (SELECT nullif(count(request_id), 0) FROM inputs) AS request_share,
    training_rows = 0 AS unseen
FROM {{category_cells}}
GROUP BY 1, 2
