SELECT
    * EXCLUDE (lead_us, clock),
    (epoch_us(estimated_departure) - epoch_us(scheduled_departure)) / 6e7 AS predicted_delay_minutes,
    lead_us / 6e7 AS minutes_until_departure,
    predicted_delay_minutes >= 5 AS is_predicted_delayed_5min,
    clock::DATE AS date, hour(clock)::INT AS hour, dayname(clock) AS weekday, isodow(clock) >= 6 AS weekend
FROM (
    SELECT
        *,
        epoch_us(scheduled_departure) - epoch_us(collection_timestamp) AS lead_us,
        timezone('Europe/Zurich', scheduled_departure) AS clock
    FROM departure_snapshots
)
WHERE operating_day IS NOT NULL AND journey_ref IS NOT NULL AND station_id IS NOT NULL AND city IS NOT NULL
    AND estimated_departure IS NOT NULL AND lead_us BETWEEN 300000000 AND 900000000
QUALIFY row_number() OVER (
    PARTITION BY operating_day, journey_ref, station_id
    ORDER BY
        abs(lead_us - 600000000), collection_timestamp DESC, batch_id, city, station_type, station_name,
        stop_point_ref, transport_mode, product_category, public_code, line, train_number, origin, destination,
        planned_platform, estimated_platform, scheduled_departure, estimated_departure, cancelled
) = 1
