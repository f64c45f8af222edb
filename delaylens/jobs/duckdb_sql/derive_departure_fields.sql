SELECT
    batch_id, operating_day, journey_ref, station_id, collection_timestamp, scheduled_departure, estimated_departure,
    estimated_departure IS NOT NULL AS has_realtime,
    (epoch_us(estimated_departure) - epoch_us(scheduled_departure)) / 6e7 AS predicted_delay_minutes,
    timezone('Europe/Zurich', collection_timestamp) AS collection_timestamp_local,
    timezone('Europe/Zurich', scheduled_departure) AS scheduled_departure_local,
    timezone('Europe/Zurich', estimated_departure) AS estimated_departure_local,
    scheduled_departure_local::DATE AS date,
    hour(scheduled_departure_local)::INT AS hour,
    dayname(scheduled_departure_local) AS weekday,
    isodow(scheduled_departure_local) >= 6 AS weekend,
    (epoch_us(scheduled_departure) - epoch_us(collection_timestamp)) / 6e7 AS minutes_until_departure
FROM departure_snapshots
