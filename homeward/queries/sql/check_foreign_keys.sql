WITH referred AS (
    SELECT batch_id, unnest(['dim_animal', 'dim_breed', 'dim_time']) AS dimension_name,
        unnest([to_json([animal_type, sex_upon_intake, age_bucket])::VARCHAR, breed,
            outcome_datetime::DATE::VARCHAR]) AS member
    FROM affiliate_stays
), known AS (
    SELECT DISTINCT true AS is_known, unnest(['dim_animal', 'dim_breed', 'dim_time']) AS dimension_name,
        unnest([to_json([animal_type, sex_upon_intake, age_bucket])::VARCHAR, breed,
            outcome_datetime::DATE::VARCHAR]) AS member
    FROM {{staging_table}}
)
SELECT batch_id, dimension_name, count(member) AS referring_rows,
    count(member) FILTER (is_known IS NULL) AS orphan_rows,
    count(DISTINCT member) FILTER (is_known IS NULL) AS missing_members
FROM referred LEFT JOIN known USING (dimension_name, member)
GROUP BY 1, 2
