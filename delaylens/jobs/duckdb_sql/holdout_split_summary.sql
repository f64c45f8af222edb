SELECT
    split, split_method, count(*) AS row_count,
    min(collection_timestamp) AS time_min, max(collection_timestamp) AS time_max,
    avg(predicted_delay_minutes) AS target_mean, median(predicted_delay_minutes) AS target_median,
    count(DISTINCT batch_id) AS batches, count(DISTINCT batch_id) FILTER (sides = 2) AS shared_batches
FROM (SELECT *, count(DISTINCT split) OVER (PARTITION BY batch_id) AS sides FROM chronological_holdout)
GROUP BY ALL
