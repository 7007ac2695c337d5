SELECT record_no, animal_type, color, intake_type, intake_condition,
    if(isnan(age_upon_intake_years), NULL, age_upon_intake_years) AS age_years,
    intake_month, intake_weekday, intake_hour,
    string_split(breed, ' ')[1] AS primary_breed,
    CASE contains(sex_upon_intake, 'Male') WHEN true THEN 'Male' WHEN false THEN 'Female' END AS sex,
    if(isnan(time_in_shelter_days), NULL, time_in_shelter_days) AS time_in_shelter_days
FROM shelter_stays
WHERE outcome_type = 'Adoption' AND animal_type IN ('Dog', 'Cat')
