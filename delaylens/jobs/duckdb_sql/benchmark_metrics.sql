SELECT
    model, count(*) AS test_rows, count(DISTINCT collection_date) AS test_dates,
    count(*) FILTER (group_median_fallback) AS group_fallback_rows,
    avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
    if(count(DISTINCT actual_delay) > 1, 1 - avg(miss * miss) / var_pop(actual_delay), NULL) AS r2,
    avg(miss) AS mean_error, quantile_cont(abs(miss), 0.9) AS p90_absolute_error,
    100 - 100 * mae / nullif(avg(abs(baseline_miss)), 0) AS mae_improvement_vs_baseline_pct
FROM (
    SELECT
        *,
        max(miss) FILTER (model = 'median_baseline') OVER (PARTITION BY operating_day, journey_ref, station_id)
            AS baseline_miss
    FROM benchmark_errors
)
GROUP BY model
