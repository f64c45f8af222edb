SELECT
    row_number() OVER (ORDER BY operating_day, journey_ref, station_id) AS transport_id,
    operating_day, journey_ref, station_id, city,
    strftime(timezone('UTC', collection_timestamp), '%Y-%m-%d %H:%M:%S') AS collection_time_utc,
    weather_id,
    strftime(timezone('UTC', reference_timestamp), '%Y-%m-%d %H:%M:%S') AS reference_time_utc,
    weather_time_gap_minutes
FROM build_analysis_dataset
LEFT JOIN (
    SELECT *, row_number() OVER (ORDER BY city, weather_station_abbr, reference_timestamp) AS weather_id
    FROM merge_weather_readings
) USING (city, weather_station_abbr, reference_timestamp)
