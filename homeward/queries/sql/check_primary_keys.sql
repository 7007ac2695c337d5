SELECT batch_id, source_row_id, if(source_row_id IS NULL, 'null_key', 'duplicate_key') AS violation,
    count(*) AS row_count
FROM affiliate_stays
GROUP BY 1, 2
HAVING count(source_row_id) <> 1
