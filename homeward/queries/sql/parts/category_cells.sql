-- Each row of the relation "inputs" once per categorical feature.
SELECT *, unnest(range(7)) AS feature_no,
    unnest(['animal_type', 'breed_group', 'color_primary', 'sex_upon_intake', 'age_bucket', 'intake_type',
        'intake_condition']) AS feature,
    unnest([animal_type, breed_group, color_primary, sex_upon_intake, age_bucket, intake_type, intake_condition])
        AS level
FROM inputs
