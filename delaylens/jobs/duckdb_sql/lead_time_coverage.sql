WITH shown AS (
    SELECT floor(minutes_until_departure / 5)::BIGINT * 5 AS lead_from_minutes, avg(predicted_delay_minutes) AS delay
    FROM (
        SELECT
            *,
            (epoch_us(scheduled_departure) - epoch_us(collection_timestamp)) / 6e7 AS minutes_until_departure,
            (epoch_us(estimated_departure) - epoch_us(scheduled_departure)) / 6e7 AS predicted_delay_minutes
        FROM departure_snapshots
    )
    WHERE operating_day || journey_ref || station_id || city IS NOT NULL AND minutes_until_departure IS NOT NULL
    GROUP BY lead_from_minutes, operating_day, journey_ref, station_id
)
SELECT
    lead_from_minutes, count(*) AS journey_stops, count(delay) AS journey_stops_with_estimate,
    avg(delay) AS avg_predicted_delay_min
FROM shown
GROUP BY ALL
