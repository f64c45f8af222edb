WITH candidates AS (
    SELECT 1 AS attempt, 'collection_date' AS method, min(collection_timestamp) AS cutoff
    FROM collection_times
    GROUP BY collection_date
    UNION SELECT 2, 'batch_id', begins FROM batch_spans
    UNION SELECT 3, 'timestamp', collection_timestamp FROM collection_times
), safe AS (
    SELECT *
    FROM (SELECT * FROM candidates QUALIFY cutoff > min(cutoff) OVER (PARTITION BY attempt))
    ANTI JOIN batch_spans ON begins < cutoff AND cutoff <= ends
    QUALIFY attempt = min(attempt) OVER ()
), chosen AS (
    SELECT * FROM safe QUALIFY row_number() OVER (ORDER BY cutoff) = 4 * (count(*) OVER () + 1) // 5
)
SELECT
    operating_day, journey_ref, station_id, batch_id, collection_timestamp,
    timezone('Europe/Zurich', collection_timestamp)::DATE AS collection_date,
    city, transport_mode,
    CASE
        WHEN hour BETWEEN 6 AND 8 THEN 'morning_peak'
        WHEN hour BETWEEN 9 AND 15 THEN 'daytime'
        WHEN hour BETWEEN 16 AND 18 THEN 'evening_peak'
        ELSE 'off_peak'
    END AS day_period,
    predicted_delay_minutes,
    if(collection_timestamp < (SELECT cutoff FROM chosen), 'train', 'test') AS split,
    (SELECT method FROM chosen) AS split_method
FROM select_departure_observations
