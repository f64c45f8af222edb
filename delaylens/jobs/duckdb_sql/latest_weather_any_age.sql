SELECT
    operating_day, journey_ref, station_id, o.city, collection_timestamp,
    weather_station_abbr, reference_timestamp, temperature_c, precipitation_mm_10min,
    (epoch_us(collection_timestamp) - epoch_us(reference_timestamp)) / 6e7 AS gap_minutes,
    coalesce(gap_minutes <= 30, false) AS within_tolerance
FROM select_departure_observations o
ASOF LEFT JOIN (
    SELECT * FROM merge_weather_readings
    QUALIFY row_number() OVER (PARTITION BY city, reference_timestamp ORDER BY weather_station_abbr DESC) = 1
) w ON w.city = o.city AND collection_timestamp >= reference_timestamp
