SELECT *, CASE WHEN NOT contains(breed_clean, '/') THEN breed_clean
    WHEN split_part(breed_clean, '/', 1) ILIKE '%mix%' THEN trim(split_part(breed_clean, '/', 1))
    ELSE trim(split_part(breed_clean, '/', 1)) || ' Mix' END AS display_breed
FROM {{training_table}}
