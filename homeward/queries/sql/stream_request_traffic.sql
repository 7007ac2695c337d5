SELECT date_trunc('hour', received_at) AS hour_start, status, count(DISTINCT request_id) AS requests
FROM scoring_requests JOIN {{validate_requests}} USING (request_id)
GROUP BY 1, 2
