WITH "export" AS (SELECT * FROM shelter_stays), records AS {{numbered_records}}, fields AS (
    SELECT source_row_id,
        unnest(['age_upon_intake', 'intake_datetime', 'outcome_datetime']) AS column_name,
        unnest([texts.age_upon_intake, texts.intake_datetime, texts.outcome_datetime]) AS lost_value,
        unnest([age_in_days IS NULL, staged.intake_datetime IS NULL, staged.outcome_datetime IS NULL]) AS is_null
    FROM {{staged_records}} staged JOIN {{cleaned_records}} texts ON texts.ids.source_row_id = staged.source_row_id
)
SELECT column_name, lost_value, count(*) AS row_count, min(source_row_id) AS first_source_row_id
FROM fields
WHERE is_null AND lost_value IS NOT NULL
GROUP BY ALL
