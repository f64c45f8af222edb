SELECT row_number() OVER (ORDER BY source, city, source_station_id, station_name, station_type) AS station_key, *
FROM (
    SELECT city, 'transport' AS source, station_id AS source_station_id, station_name, station_type
    FROM select_departure_observations
    UNION
    SELECT city, 'weather', weather_station_abbr, weather_station_name, 'weather' FROM merge_weather_readings
)
