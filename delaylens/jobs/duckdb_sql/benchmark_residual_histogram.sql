WITH residuals AS (
    SELECT round((actual_delay - pred_group_median) * 6e7)::HUGEINT AS us FROM median_benchmarks
), extent AS (
    SELECT min(us) - if(min(us) = max(us), 30000000, 0) AS low, max(us) + if(min(us) = max(us), 30000000, 0) AS high
    FROM residuals
), bins AS (
    SELECT unnest(range(1, 41))::INT AS bin, low, high - low AS span FROM extent
)
SELECT
    bin, (low + span * (bin - 1) / 40) / 6e7 AS bin_low, (low + span * bin / 40) / 6e7 AS bin_high,
    count(us) AS observations
FROM bins LEFT JOIN residuals ON (us - low) * 40 >= span * (bin - 1) AND ((us - low) * 40 < span * bin OR bin = 40)
GROUP BY ALL
