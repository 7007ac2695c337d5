SELECT min(source_row_id) AS source_row_id, * EXCLUDE (source_row_id) FROM {{staging_table}} GROUP BY ALL
