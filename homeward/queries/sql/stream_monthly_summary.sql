SELECT * FROM {{monthly_outcome_summary}}
