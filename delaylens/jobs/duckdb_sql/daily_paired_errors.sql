SELECT
    collection_date, count(*) AS observations,
    sum(abs(pred_group_median - actual_delay)) AS abs_model,
    sum(abs(pred_median_baseline - actual_delay)) AS abs_reference,
    sum((pred_group_median - actual_delay) ** 2) AS sq_model,
    sum((pred_median_baseline - actual_delay) ** 2) AS sq_reference
FROM median_benchmarks
GROUP BY ALL
