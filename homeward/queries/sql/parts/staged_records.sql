-- The relation "records", staged. Its struct "ids" holds the keys, and its list "absent" the columns its source lacks.
WITH typed AS (
    SELECT * REPLACE (
        CASE WHEN strftime(try_cast(intake_datetime AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = intake_datetime
            AND year(try_cast(intake_datetime AS TIMESTAMP)) BETWEEN 1678 AND 2261
            THEN try_cast(intake_datetime AS TIMESTAMP) END AS intake_datetime,
        CASE WHEN strftime(try_cast(outcome_datetime AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = outcome_datetime
            AND year(try_cast(outcome_datetime AS TIMESTAMP)) BETWEEN 1678 AND 2261
            THEN try_cast(outcome_datetime AS TIMESTAMP) END AS outcome_datetime),
        regexp_extract(lower(age_upon_intake), '^([0-9]+)[\t-\r\x{85}\p{Z}]+([\p{L}\p{N}_]+)',
            ['amount', 'unit']) AS age
    FROM {{cleaned_records}}
    WHERE animal_type IN ('Dog', 'Cat') OR 'animal_type' IN absent
), measured AS (
    SELECT *, try_cast(try_cast(age.amount AS BIGINT)::HUGEINT * CASE
        WHEN age.unit LIKE '%day%' THEN 1 WHEN age.unit LIKE '%week%' THEN 7
        WHEN age.unit LIKE '%month%' THEN 30 WHEN age.unit LIKE '%year%' THEN 365 END AS BIGINT) AS age_in_days
    FROM typed
)
SELECT ids.*, animal_id, name, animal_type, breed, color, sex_upon_intake, age_upon_intake,
    intake_datetime, outcome_datetime, intake_type, intake_condition, outcome_type, outcome_subtype, age_in_days,
    CASE WHEN age_in_days < 180 THEN 'baby' WHEN age_in_days < 730 THEN 'young'
        WHEN age_in_days < 2920 THEN 'adult' WHEN age_in_days >= 2920 THEN 'senior' END AS age_bucket,
    CASE WHEN outcome_datetime >= intake_datetime
        THEN date_diff('second', intake_datetime, outcome_datetime) // 86400 END AS length_of_stay_days,
    name IS NOT NULL AS has_name,
    animal_type = 'Dog' AS is_dog,
    animal_type = 'Cat' AS is_cat,
    if('outcome_type' IN absent, NULL, (outcome_type = 'Adoption') IS TRUE) AS is_adopted,
    if('outcome_type' IN absent, NULL, (outcome_type = 'Transfer') IS TRUE) AS is_transferred,
    if('outcome_type' IN absent, NULL, (outcome_type IN ('Died', 'Euthanasia')) IS TRUE) AS is_died_or_euthanized,
    year(intake_datetime)::INT AS intake_year,
    month(intake_datetime)::INT AS intake_month,
    day(intake_datetime)::INT AS intake_day,
    (isodow(intake_datetime) - 1)::INT AS intake_dayofweek,
    if('intake_datetime' IN absent, NULL, (isodow(intake_datetime) > 5) IS TRUE) AS intake_is_weekend,
    year(outcome_datetime)::INT AS outcome_year,
    month(outcome_datetime)::INT AS outcome_month,
    day(outcome_datetime)::INT AS outcome_day,
    (isodow(outcome_datetime) - 1)::INT AS outcome_dayofweek,
    if('outcome_datetime' IN absent, NULL, (isodow(outcome_datetime) > 5) IS TRUE) AS outcome_is_weekend
FROM measured
