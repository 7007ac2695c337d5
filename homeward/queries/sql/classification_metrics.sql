SELECT model_version, days_window,
    count(*) FILTER (positive AND probability > 0.5) AS tp, count(*) FILTER (NOT positive AND probability > 0.5) AS fp,
    count(*) FILTER (positive) - tp AS fn, count(*) FILTER (NOT positive) - fp AS tn,
    (tp + tn) / count(*) AS accuracy, tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score
FROM {{usable_forecasts}}
GROUP BY 1, 2
