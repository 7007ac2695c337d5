-- Once a file's sound fields are taken off its front, what is left begins with the fault.
SELECT file_id, file_name, CASE
    WHEN regexp_full_match(csv_text, '\x{FEFF}?(\r?\n)*') THEN 'no header'
    WHEN rest = '' THEN 'record wider than header'
    WHEN regexp_full_match(rest, '"([^"]|"")*') THEN 'unclosed quote'
    WHEN starts_with(rest, '"') THEN 'text after closing quote'
    ELSE 'quote inside unquoted field' END AS reason
FROM (
    SELECT *, regexp_replace(csv_text || chr(10), '^\x{FEFF}?(("([^"]|"")*"|[^",\n]*)(,|\r?\n))*', '') AS rest
    FROM export_files ANTI JOIN {{file_cells}} USING (file_id)
)
