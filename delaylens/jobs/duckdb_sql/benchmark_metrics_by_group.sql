SELECT
    group_variable, group_value, model, count(*) AS observations,
    avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
    if(count(DISTINCT actual_delay) > 1, 1 - avg(miss * miss) / var_pop(actual_delay), NULL) AS r2,
    avg(miss) AS mean_error, quantile_cont(abs(miss), 0.9) AS p90_absolute_error
FROM benchmark_errors UNPIVOT (group_value FOR group_variable IN (city, transport_mode, day_period))
GROUP BY ALL
