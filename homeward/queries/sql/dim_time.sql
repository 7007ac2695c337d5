SELECT row_number() OVER (ORDER BY full_date) AS time_key, *
FROM (
    SELECT DISTINCT outcome_year, outcome_month, outcome_day, outcome_dayofweek, outcome_is_weekend,
        outcome_datetime::DATE AS full_date
    FROM {{staging_table}}
    WHERE outcome_datetime IS NOT NULL
)
