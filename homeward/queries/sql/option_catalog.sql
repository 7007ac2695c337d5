WITH items AS (
    SELECT DISTINCT
        unnest(['breeds.' || animal_type, 'colors.' || animal_type, 'intake_types', 'intake_conditions']) AS list_name,
        unnest([nullif(display_breed, 'Unknown'), color_primary, intake_type, intake_condition]) AS item
    FROM {{displayed_training_rows}}
)
SELECT list_name, row_number() OVER (PARTITION BY list_name ORDER BY item)::INT AS item_position, item,
    count(*) OVER (PARTITION BY list_name)::INT AS list_size
FROM items
WHERE item IS NOT NULL
UNION ALL VALUES ('animal_types', 1, 'Dog', 2), ('animal_types', 2, 'Cat', 2)
