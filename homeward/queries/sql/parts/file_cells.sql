-- Every field of every readable branch file. The header is record 0.
WITH texts AS (
    SELECT file_id, regexp_replace(csv_text, '^\x{FEFF}', '') || chr(13) || chr(10) AS body FROM export_files
), tokenized AS (
    SELECT file_id, body, regexp_extract_all(body, '("([^"]|"")*"|[^",\n]*?)(,|\r?\n)') AS tokens FROM texts
), tokens AS (
    SELECT file_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS token_no
    FROM tokenized
    WHERE array_to_string(tokens, '') = body
), marked AS (
    SELECT *, NOT ends_with(lag(token, 1, '') OVER (PARTITION BY file_id ORDER BY token_no), ',') AS starts_line
    FROM tokens
), numbered AS (
    SELECT file_id, token_no, regexp_replace(token, '(,|\r?\n)$', '') AS field,
        count(*) FILTER (starts_line) OVER (PARTITION BY file_id ORDER BY token_no) - 1 AS record_index
    FROM marked
    WHERE NOT (starts_line AND regexp_full_match(token, '\r?\n'))
), cells AS (
    SELECT file_id, record_index,
        row_number() OVER (PARTITION BY file_id, record_index ORDER BY token_no)::INT AS field_position,
        if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field) AS cell
    FROM numbered
)
SELECT *, if(cell IN {{null_tokens}}, NULL, cell) AS cell_value,
    trim(regexp_replace(lower(cell), '[^a-z0-9]+', '_', 'g'), '_') AS normalized
FROM cells
QUALIFY max(field_position) OVER (PARTITION BY file_id)
    = max(field_position) FILTER (record_index = 0) OVER (PARTITION BY file_id)
