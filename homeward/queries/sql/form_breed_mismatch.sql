WITH trained AS (
    SELECT animal_type, breed, display_breed, breed_group AS training_group, is_mix, count(*) AS stays
    FROM {{displayed_training_rows}}
    GROUP BY ALL
), offered AS (
    SELECT *, (display_breed ILIKE '%mix%')::INT AS form_is_mix, if(animal_type = 'Cat', 'Cat', coalesce((
        SELECT arg_min(breed_group, rule_no) FROM breed_keywords WHERE taxonomy = 'form'
            AND if(whole_text, lower(trim(display_breed)) = keyword, contains(lower(trim(display_breed)), keyword))
    ), 'Other')) AS form_group
    FROM trained
)
SELECT animal_type, breed, display_breed, training_group, form_group, is_mix AS training_is_mix, form_is_mix,
    (training_group, is_mix) <> (form_group, form_is_mix) AS differs, stays
FROM offered
