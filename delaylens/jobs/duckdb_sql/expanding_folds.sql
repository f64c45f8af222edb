WITH train AS (
    SELECT * FROM chronological_holdout WHERE split = 'train'
), late_cutoffs AS (
    SELECT cutoff
    FROM (SELECT min(collection_timestamp) AS cutoff FROM train GROUP BY collection_date ORDER BY 1 OFFSET 1)
    ANTI JOIN (
        SELECT min(collection_timestamp) AS begins, max(collection_timestamp) AS ends
        FROM train
        WHERE batch_id IS NOT NULL
        GROUP BY batch_id
    ) ON begins < cutoff AND cutoff <= ends
    WHERE (SELECT count(DISTINCT collection_date) FROM train) >= 4
    QUALIFY row_number() OVER (ORDER BY cutoff) > greatest(1, count(*) OVER () // 2)
), starts AS (
    SELECT unnest([cutoffs[1 + i * m // least(3, m)] FOR i IN range(least(3, m))]) AS validation_start
    FROM (SELECT list(cutoff ORDER BY cutoff) AS cutoffs, count(*) AS m FROM late_cutoffs)
)
SELECT
    row_number() OVER (ORDER BY validation_start)::INT AS fold, validation_start, validation_end,
    count(*) FILTER (collection_timestamp < validation_start) AS train_rows,
    count(*) FILTER (collection_timestamp >= validation_start) AS validation_rows,
    max(collection_date) FILTER (collection_timestamp < validation_start) AS train_last_date,
    min(collection_date) FILTER (collection_timestamp >= validation_start) AS validation_first_date,
    max(collection_date) AS validation_last_date
FROM (SELECT *, lead(validation_start) OVER (ORDER BY validation_start) AS validation_end FROM starts)
JOIN train ON validation_end IS NULL OR collection_timestamp < validation_end
GROUP BY validation_start, validation_end
HAVING train_rows >= 50 AND validation_rows > 0
