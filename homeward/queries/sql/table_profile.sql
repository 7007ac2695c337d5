WITH flagged AS (
    SELECT outcome_type = 'Adoption' AND animal_type IN ('Dog', 'Cat') AS in_cohort,
        COLUMNS(*) IS NULL OR (typeof(COLUMNS(*)) = 'DOUBLE' AND isnan(try_cast(COLUMNS(*) AS DOUBLE)))
    FROM shelter_stays
), cells AS (
    UNPIVOT flagged ON COLUMNS(* EXCLUDE (in_cohort)) INTO NAME column_name VALUE is_missing
), layout AS (
    SELECT column_name, row_number() OVER ()::INT AS column_position,
        CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS data_type
    FROM (DESCRIBE shelter_stays)
)
SELECT layout.*, count(is_missing) AS row_count, count(*) FILTER (is_missing) AS missing_count,
    count(*) FILTER (in_cohort) AS cohort_rows, count(*) FILTER (in_cohort AND is_missing) AS cohort_missing
FROM layout LEFT JOIN cells USING (column_name)
GROUP BY 1, 2, 3
