WITH "export" AS (SELECT * FROM shelter_stays), records AS {{numbered_records}}
SELECT coalesce(animal_type, 'NULL') AS animal_type, count(*) AS rows_before,
    count(*) FILTER (animal_type IN ('Dog', 'Cat')) AS rows_after, rows_before - rows_after AS rows_removed
FROM {{cleaned_records}}
GROUP BY 1
