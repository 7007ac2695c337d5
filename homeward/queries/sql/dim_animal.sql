SELECT row_number() OVER (ORDER BY animal_type, sex_upon_intake NULLS LAST, age_bucket NULLS LAST) AS animal_key, *
FROM (SELECT DISTINCT animal_type, sex_upon_intake, age_bucket, is_dog, is_cat FROM {{staging_table}})
