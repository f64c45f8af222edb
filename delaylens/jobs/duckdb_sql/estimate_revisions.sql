WITH steps AS (
    SELECT
        operating_day, journey_ref, station_id, collection_timestamp,
        max(predicted_delay_minutes) AS delay,
        abs(delay - lag(delay) OVER (PARTITION BY operating_day, journey_ref, station_id ORDER BY collection_timestamp))
            AS step
    FROM derive_departure_fields
    WHERE operating_day || journey_ref || station_id IS NOT NULL
        AND collection_timestamp IS NOT NULL AND predicted_delay_minutes IS NOT NULL
    GROUP BY operating_day, journey_ref, station_id, collection_timestamp
)
SELECT
    operating_day, journey_ref, station_id, count(*) AS snapshots,
    min(collection_timestamp) AS first_collected, max(collection_timestamp) AS last_collected,
    arg_min(delay, collection_timestamp) AS first_delay, arg_max(delay, collection_timestamp) AS last_delay,
    count(*) FILTER (step > 0) AS revisions, max(step) AS largest_step
FROM steps
GROUP BY ALL
