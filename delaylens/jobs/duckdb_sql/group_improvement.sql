SELECT
    group_variable, group_value, m.observations, b.mae AS baseline_mae,
    m.mae AS model_mae, m.rmse AS model_rmse, m.r2 AS model_r2,
    round(100 * (b.mae - m.mae) / nullif(b.mae, 0), 9) AS mae_improvement_pct,
    row_number() OVER (PARTITION BY group_variable ORDER BY mae_improvement_pct DESC, group_value)::INT AS sort_order
FROM benchmark_metrics_by_group m JOIN benchmark_metrics_by_group b USING (group_variable, group_value)
WHERE m.model = 'group_median' AND b.model = 'median_baseline' AND group_variable != 'day_period'
