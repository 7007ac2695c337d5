SELECT DISTINCT model_version, days_window, probability AS threshold,
    count(*) FILTER (positive) OVER accepted AS tp, count(*) FILTER (NOT positive) OVER accepted AS fp,
    tp / (tp + fp) AS "precision", tp / greatest(count(*) FILTER (positive) OVER whole, 1) AS recall,
    fp / greatest(count(*) FILTER (NOT positive) OVER whole, 1) AS false_positive_rate
FROM {{usable_forecasts}}
WINDOW whole AS (PARTITION BY model_version, days_window),
    accepted AS (PARTITION BY model_version, days_window ORDER BY probability DESC)
