WITH chosen AS (
    SELECT submitted_at,
        unnest(['animal_types', 'intake_types', 'intake_conditions', 'breeds.' || species, 'colors.' || species])
            AS list_name,
        unnest([animal_type, intake_type, intake_condition, selected_breed, color_primary]) AS item
    FROM (SELECT *, if(animal_type IN ('Dog', 'Cat'), animal_type, NULL) AS species FROM intake_forms)
)
SELECT list_name, item AS form_value, count(*) AS form_count, max(submitted_at) AS last_submitted_at
FROM chosen ANTI JOIN {{option_catalog}} USING (list_name, item)
WHERE list_name IS NOT NULL AND item IS NOT NULL
GROUP BY 1, 2
