SELECT batch_id, row_count, count(*) FILTER (status = 'FAIL')::INT AS fail_count,
    count(*) FILTER (status = 'WARN')::INT AS warn_count, fail_count = 0 AS passed,
    if(fail_count = 0, row_count, 0) AS published_rows
FROM {{affiliate_quality_report}}
JOIN (SELECT batch_id, count(*) AS row_count FROM affiliate_stays GROUP BY 1) USING (batch_id)
GROUP BY batch_id, row_count
