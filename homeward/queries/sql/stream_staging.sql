SELECT * EXCLUDE (source_row_id) FROM {{staged_stays}}
