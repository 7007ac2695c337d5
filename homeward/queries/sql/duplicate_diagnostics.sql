SELECT count(*) AS staged_rows,
    count(*) - (SELECT count(*) FROM {{staging_deduplicated}}) AS surplus_copies,
    if(count(animal_id) > 0, count(*) FILTER (with_same_id > 1), NULL) AS rows_sharing_animal_id,
    nullif(count(DISTINCT animal_id), 0) AS distinct_animal_ids
FROM (SELECT animal_id, count(*) OVER (PARTITION BY animal_id) AS with_same_id FROM {{staging_table}})
