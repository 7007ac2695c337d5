-- Each row of the relation "inputs" once per numeric feature.
SELECT *, unnest(range(7, 19)) AS feature_no,
    unnest(['age_in_days', 'has_name', 'is_mix', 'is_puppy_kitten', 'is_senior', 'intake_year', 'intake_month',
        'intake_day', 'intake_dayofweek', 'intake_is_weekend', 'is_summer', 'is_holiday_season']) AS feature,
    unnest([age_in_days, has_name, is_mix, is_puppy_kitten, is_senior, intake_year, intake_month,
        intake_day, intake_dayofweek, intake_is_weekend, is_summer, is_holiday_season])::DOUBLE AS amount
FROM inputs
