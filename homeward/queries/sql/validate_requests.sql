WITH requests AS (
    SELECT DISTINCT request_id,
        CASE WHEN json_valid(request_json) AND regexp_matches(request_json, '^\s*\{') THEN request_json END AS body
    FROM scoring_requests
), sent AS (
    SELECT request_id, member.key AS field, member.type AS kind, member.value ->> '$' AS spelling
    FROM requests, json_each(body) member
    QUALIFY row_number() OVER (PARTITION BY request_id, member.key ORDER BY member.id DESC) = 1
), required AS (
    SELECT request_id, body, true AS is_text, unnest(['animal_type', 'breed_group', 'color_primary', 'sex_upon_intake',
        'age_bucket', 'intake_type', 'intake_condition']) AS field
    FROM requests
    UNION ALL
    SELECT request_id, body, false, unnest(['is_mix', 'age_in_days', 'has_name', 'is_puppy_kitten', 'is_senior',
        'intake_year', 'intake_month', 'intake_day', 'intake_dayofweek', 'intake_is_weekend', 'is_summer',
        'is_holiday_season', 'days_window'])
    FROM requests
), typed AS (
    SELECT *, coalesce(kind, 'NULL') = 'NULL' AS is_missing, CASE
        WHEN is_text THEN if(kind = 'VARCHAR', spelling, NULL)
        WHEN kind = 'BOOLEAN' THEN if(spelling = 'true', '1', '0')
        WHEN regexp_full_match(spelling, '[+-]?\d+') THEN try_cast(spelling AS BIGINT)::VARCHAR
        WHEN kind = 'DOUBLE' AND try_cast(spelling AS DOUBLE) % 1 = 0
            THEN try_cast(try_cast(spelling AS DOUBLE) AS BIGINT)::VARCHAR END AS accepted
    FROM required LEFT JOIN sent USING (request_id, field)
), judged AS (
    SELECT request_id, map(list(field), list(accepted)) AS sent_values, CASE
        WHEN body IS NULL THEN ['malformed', NULL]
        WHEN bool_or(is_missing) THEN ['missing_field', min(field) FILTER (is_missing)]
        WHEN bool_or(accepted IS NULL) THEN ['bad_type', min(field) FILTER (accepted IS NULL)]
        WHEN bool_or(field = 'days_window' AND accepted NOT IN ('7', '14', '30', '60'))
            THEN ['bad_window', 'days_window']
        ELSE ['ok', NULL] END AS verdict
    FROM typed
    GROUP BY request_id, body
)
SELECT request_id, verdict[1] AS status, verdict[2] AS bad_field, ok['animal_type'] AS animal_type,
    ok['breed_group'] AS breed_group, ok['is_mix']::BIGINT AS is_mix, ok['color_primary'] AS color_primary,
    ok['sex_upon_intake'] AS sex_upon_intake, ok['age_bucket'] AS age_bucket, ok['age_in_days']::BIGINT AS age_in_days,
    ok['has_name']::BIGINT AS has_name, ok['is_puppy_kitten']::BIGINT AS is_puppy_kitten,
    ok['is_senior']::BIGINT AS is_senior, ok['intake_type'] AS intake_type, ok['intake_condition'] AS intake_condition,
    ok['intake_year']::BIGINT AS intake_year, ok['intake_month']::BIGINT AS intake_month,
    ok['intake_day']::BIGINT AS intake_day, ok['intake_dayofweek']::BIGINT AS intake_dayofweek,
    ok['intake_is_weekend']::BIGINT AS intake_is_weekend, ok['is_summer']::BIGINT AS is_summer,
    ok['is_holiday_season']::BIGINT AS is_holiday_season, ok['days_window']::BIGINT AS days_window
FROM (SELECT *, if(verdict[1] = 'ok', sent_values, NULL) AS ok FROM judged)
