WITH members AS (
    SELECT
        f.*, city, transport_mode, day_period, predicted_delay_minutes AS delay,
        if(collection_timestamp < validation_start, predicted_delay_minutes, NULL) AS known_delay
    FROM expanding_folds f
    JOIN chronological_holdout ON split = 'train' AND (validation_end IS NULL OR collection_timestamp < validation_end)
), predicted AS (
    SELECT
        *,
        median(known_delay) OVER (PARTITION BY fold) AS overall,
        if(transport_mode IS NOT NULL AND count(known_delay) OVER own >= 10, median(known_delay) OVER own, overall)
            AS by_group
    FROM members
    WINDOW own AS (PARTITION BY fold, city, transport_mode, day_period)
    QUALIFY known_delay IS NULL
)
SELECT
    fold, train_rows, validation_rows, train_last_date, validation_first_date, validation_last_date,
    avg(abs(overall - delay)) AS baseline_mae, avg(abs(by_group - delay)) AS group_median_mae,
    (SELECT avg(abs(overall - delay)) FROM predicted) AS weighted_baseline_mae,
    (SELECT avg(abs(by_group - delay)) FROM predicted) AS weighted_group_median_mae
FROM predicted
GROUP BY 1, 2, 3, 4, 5, 6
