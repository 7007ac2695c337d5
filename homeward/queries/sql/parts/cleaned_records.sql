-- The relation "records" with its 13 standard columns stripped and its categories title-cased.
WITH stripped AS (
    SELECT ids, absent, nullif(regexp_replace(COLUMNS(* EXCLUDE (ids, absent)),
        '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'), '')
    FROM records
)
SELECT ids, absent, animal_id, name, age_upon_intake, intake_datetime, outcome_datetime,
    list_aggregate(list_transform(
        regexp_extract_all(COLUMNS('^(breed|color|sex_upon_intake|intake_condition|.*type)$'),
            '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
        lambda run: upper(run[1]) || lower(run[2:])), 'string_agg', '')
FROM stripped
