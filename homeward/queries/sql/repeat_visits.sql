SELECT source_row_id, animal_id, row_number() OVER visits AS visit_no,
    count(*) OVER (PARTITION BY animal_id) AS visit_count,
    lag(outcome_type) OVER visits AS previous_outcome_type,
    CASE WHEN lag(outcome_datetime) OVER visits <= intake_datetime
        THEN date_diff('second', lag(outcome_datetime) OVER visits, intake_datetime) // 86400 END AS days_away,
    lag(is_adopted, 1, false) OVER visits AS returned_after_adoption
FROM {{staging_deduplicated}}
WHERE animal_id IS NOT NULL AND intake_datetime IS NOT NULL
WINDOW visits AS (PARTITION BY animal_id ORDER BY intake_datetime, source_row_id)
