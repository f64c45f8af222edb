SELECT *, prediction - actual_delay AS miss
FROM median_benchmarks
UNPIVOT (prediction FOR model IN (pred_median_baseline AS median_baseline, pred_group_median AS group_median))
