WITH staged AS {{staged_after_changes}}, touched AS (
    SELECT DISTINCT outcome_year, outcome_month, true AS month_touched
    FROM (SELECT * FROM staged UNION ALL SELECT * FROM {{staged_stays}})
    WHERE record_no IN (SELECT record_no FROM stay_updates)
)
SELECT * REPLACE (month_touched IS TRUE AS month_touched)
FROM {{monthly_figures}} LEFT JOIN touched USING (outcome_year, outcome_month)
