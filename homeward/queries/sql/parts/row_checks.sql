-- Each row of the relation "checked" once per row check, with whether it breaks that check.
SELECT *, unnest([
    {'check_name': 'animal_type is not null', 'is_bad': animal_type IS NULL},
    {'check_name': 'outcome_type is not null', 'is_bad': outcome_type IS NULL},
    {'check_name': 'animal_type contains only expected values', 'is_bad': animal_type NOT IN ('Dog', 'Cat')},
    {'check_name': 'length_of_stay_days is not negative', 'is_bad': length_of_stay_days < 0},
    {'check_name': 'outcome_datetime is not earlier than intake_datetime',
        'is_bad': outcome_datetime < intake_datetime},
    {'check_name': 'is_adopted matches outcome_type',
        'is_bad': coalesce(is_adopted, false) <> (outcome_type = 'Adoption')},
    {'check_name': 'is_transferred matches outcome_type',
        'is_bad': coalesce(is_transferred, false) <> (outcome_type = 'Transfer')},
    {'check_name': 'is_died_or_euthanized matches outcome_type',
        'is_bad': coalesce(is_died_or_euthanized, false) <> (outcome_type IN ('Died', 'Euthanasia'))}
], recursive := true)
FROM checked
