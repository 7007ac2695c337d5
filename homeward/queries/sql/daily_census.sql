WITH stays AS (
    SELECT animal_type, intake_datetime::DATE AS began, outcome_datetime::DATE AS ended
    FROM {{staging_deduplicated}}
    WHERE length_of_stay_days IS NOT NULL
        OR (intake_datetime IS NOT NULL AND outcome_datetime IS NULL AND outcome_type IS NULL)
), days AS (
    SELECT animal_type, unnest(generate_series(
        (SELECT min(began) FROM stays), (SELECT max(coalesce(ended, began)) FROM stays), INTERVAL 1 DAY
    ))::DATE AS census_date
    FROM (SELECT DISTINCT animal_type FROM stays)
), counted AS (
    SELECT census_date, animal_type,
        (SELECT count(*) FROM stays WHERE stays.animal_type = days.animal_type AND began = census_date) AS intakes,
        (SELECT count(*) FROM stays WHERE stays.animal_type = days.animal_type AND ended = census_date) AS outcomes
    FROM days
)
SELECT *, sum(intakes - outcomes) OVER (PARTITION BY animal_type ORDER BY census_date)::BIGINT AS in_care FROM counted
