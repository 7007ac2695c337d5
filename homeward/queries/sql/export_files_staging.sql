WITH layouts AS (
    SELECT file_id, coalesce(list(column_name) FILTER (field_position IS NULL), []) AS absent
    FROM {{export_header_mapping}}
    GROUP BY 1
), records AS (
    SELECT {'file_id': file_id, 'source_row_id': record_index} AS ids, * EXCLUDE (file_id, record_index)
    FROM {{export_files_ingest}} JOIN layouts USING (file_id)
)
SELECT * FROM {{staged_records}}
