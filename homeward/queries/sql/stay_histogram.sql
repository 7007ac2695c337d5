WITH waits AS (
    SELECT time_in_shelter_days AS wait FROM shelter_stays
    WHERE outcome_type = 'Adoption' AND isfinite(time_in_shelter_days)
), span AS (
    SELECT if(min(wait) = max(wait), 0.5, 0) AS margin, min(wait) - margin AS low, max(wait) + margin AS high
    FROM waits
    HAVING count(*) > 0
), bins AS (
    SELECT bin_no, low + (bin_no - 1) * ((high - low) / 50) AS bin_start,
        if(bin_no = 50, high, low + bin_no * ((high - low) / 50)) AS bin_end
    FROM (SELECT *, unnest(range(1, 51))::INT AS bin_no FROM span)
)
SELECT *, (SELECT count(*) FROM waits WHERE wait >= bin_start AND (wait < bin_end OR bin_no = 50)) AS stay_count
FROM bins
