WITH described AS (
    SELECT
        predicted_delay_minutes AS delay, station_type, if(weekend, 'weekend', 'workday') AS day_type,
        CASE
            WHEN hour BETWEEN 6 AND 8 THEN 'morning_peak'
            WHEN hour BETWEEN 9 AND 15 THEN 'daytime'
            WHEN hour BETWEEN 16 AND 18 THEN 'evening_peak'
            ELSE 'off_peak'
        END AS day_period,
        CASE precipitation_mm_10min > 0 WHEN true THEN 'wet' WHEN false THEN 'dry' END AS rain,
        strftime(date_trunc('week', date), '%Y-%m-%d') AS week
    FROM build_analysis_dataset
)
SELECT
    circumstance, label, count(*) AS observations, avg(delay) AS avg_predicted_delay_min,
    median(delay) AS median_predicted_delay_min, quantile_cont(delay, 0.9) AS p90_predicted_delay_min,
    100 * avg((delay >= 5)::INT) AS delayed_5min_share_pct, 100 * avg((delay < 0)::INT) AS negative_delay_share_pct
FROM described UNPIVOT (label FOR circumstance IN (station_type, day_type, day_period, rain, week))
GROUP BY ALL
