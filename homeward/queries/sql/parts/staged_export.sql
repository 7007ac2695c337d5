-- The relation "export", staged, with both source_row_id and record_no.
WITH records AS {{numbered_records}}
SELECT * FROM {{staged_records}}
