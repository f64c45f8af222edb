WITH medians AS (
    SELECT city, transport_mode, day_period, median(predicted_delay_minutes) AS own_median
    FROM chronological_holdout
    WHERE split = 'train'
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT
    operating_day, journey_ref, station_id, collection_date, city, transport_mode, day_period,
    predicted_delay_minutes AS actual_delay,
    median(predicted_delay_minutes) FILTER (split = 'train') OVER () AS pred_median_baseline,
    coalesce(own_median, pred_median_baseline) AS pred_group_median,
    own_median IS NULL AS group_median_fallback
FROM chronological_holdout LEFT JOIN medians USING (city, transport_mode, day_period)
QUALIFY split = 'test'
