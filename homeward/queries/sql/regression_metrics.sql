WITH errors AS (
    SELECT model_version, actual_days, greatest(exp(predicted_log_days) - 1, 0) - actual_days AS miss,
        actual_days - avg(actual_days) OVER (PARTITION BY model_version) AS deviation
    FROM forecast_log
    WHERE isfinite(predicted_log_days) AND isfinite(actual_days) AND actual_days >= 0
)
SELECT model_version, count(*) AS row_count, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
    CASE WHEN count(*) = 1 THEN NULL WHEN count(DISTINCT actual_days) = 1 THEN bool_and(miss = 0)::DOUBLE
        ELSE 1 - sum(miss * miss) / sum(deviation * deviation) END AS r2
FROM errors
GROUP BY 1
