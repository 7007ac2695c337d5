SELECT record_no, source_column, (dense_rank() OVER (PARTITION BY source_column ORDER BY level) - 1)::INT AS level_no,
    source_column || '_' || level AS dummy_column
FROM (
    UNPIVOT {{exploration_features}}
    ON animal_type, color, intake_type, intake_condition, intake_weekday, primary_breed, sex
    INTO NAME source_column VALUE level
)
QUALIFY level_no > 0
