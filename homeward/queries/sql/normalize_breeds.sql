-- For whole-word replacement, every non-word character is put between chr(2) and chr(1), in the text and in the rule.
WITH RECURSIVE rules AS (
    SELECT row_number() OVER (ORDER BY rule_no) AS step, new_text,
        chr(1) || regexp_replace(find_text, '[^\p{L}\p{N}_]', chr(2) || '\0' || chr(1), 'g') || chr(2) AS bounded
    FROM breed_rewrites
    WHERE find_text <> ''
), spellings AS (
    SELECT coalesce(breed, 'Unknown') AS breed, count(*) AS stays FROM {{staging_table}} GROUP BY 1
), rewritten AS (
    SELECT breed, stays, 0::BIGINT AS step,
        trim(regexp_replace(regexp_replace(lower(breed), '[/&\\]', ' / ', 'g'),
            '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS body
    FROM spellings
    UNION ALL
    SELECT breed, stays, rules.step, translate(replace(
        chr(1) || regexp_replace(body, '[^\p{L}\p{N}_]', chr(2) || '\0' || chr(1), 'g') || chr(2), bounded, new_text
    ), chr(1) || chr(2), '')
    FROM rewritten JOIN rules ON rules.step = rewritten.step + 1
), tokenized AS (
    SELECT breed, stays, regexp_extract_all(
        trim(regexp_replace(body, '[\t-\r\x{85}\p{Z}]+', ' ', 'g')), ' ?[\p{L}\p{N}_]+|[^\p{L}\p{N}_]') AS tokens
    FROM rewritten
    WHERE step = (SELECT count(*) FROM rules)
), collapsed AS (
    SELECT breed, stays, array_to_string(list_filter(
        tokens, lambda token, place: place = 1 OR token <> ' ' || ltrim(tokens[place - 1])), '') AS body
    FROM tokenized
)
SELECT breed,
    array_to_string(list_transform(string_split(body, ' '), lambda word: upper(word[1]) || lower(word[2:])), ' ')
        AS breed_clean,
    stays
FROM collapsed
