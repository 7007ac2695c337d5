SELECT * EXCLUDE (record_no) FROM {{staged_stays}}
