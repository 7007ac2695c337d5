SELECT model_version, days_window, if(probability = 1, 9, floor(probability * 10))::INT AS bin_no,
    count(*) AS row_count, avg(probability) AS mean_probability, avg(positive::INT) AS observed_share
FROM {{usable_forecasts}}
GROUP BY 1, 2, 3
