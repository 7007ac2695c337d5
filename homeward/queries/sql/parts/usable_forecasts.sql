SELECT model_version, days_window, probability, actual_days <= days_window AS positive
FROM forecast_log
WHERE days_window IS NOT NULL AND isfinite(probability) AND probability BETWEEN 0 AND 1
    AND isfinite(actual_days) AND actual_days >= 0
