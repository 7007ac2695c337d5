WITH stays AS (
    SELECT animal_type, is_adopted, length_of_stay_days IS NULL AS is_open, coalesce(length_of_stay_days,
        date_diff('second', intake_datetime, max(greatest(intake_datetime, outcome_datetime)) OVER ()) // 86400) AS days
    FROM {{staging_table}}
    WHERE length_of_stay_days IS NOT NULL
        OR (intake_datetime IS NOT NULL AND outcome_datetime IS NULL AND outcome_type IS NULL)
), counted AS (
    SELECT calendar.animal_type, stay_day, count(*) AS at_risk,
        count(*) FILTER (days = stay_day AND is_adopted) AS adopted,
        count(*) FILTER (days = stay_day AND NOT is_adopted AND NOT is_open) AS other_outcomes,
        count(*) FILTER (days = stay_day AND is_open) AS still_open
    FROM (SELECT animal_type, unnest(range(max(days) + 1)) AS stay_day FROM stays GROUP BY 1) calendar
    JOIN stays ON stays.animal_type = calendar.animal_type AND days >= stay_day
    GROUP BY 1, 2
), survived AS (
    SELECT *, coalesce(product((at_risk - adopted - other_outcomes) / at_risk)
        OVER (PARTITION BY animal_type ORDER BY stay_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        1) AS earlier
    FROM counted
)
SELECT * EXCLUDE (earlier), sum(earlier * adopted / at_risk) OVER so_far AS share_adopted,
    sum(earlier * other_outcomes / at_risk) OVER so_far AS share_other,
    earlier * (at_risk - adopted - other_outcomes) / at_risk AS share_in_care
FROM survived
WINDOW so_far AS (PARTITION BY animal_type ORDER BY stay_day)
