SELECT 'transport_observations' AS table_name, count(*) AS row_count FROM select_departure_observations
UNION ALL SELECT 'weather_observations', count(*) FROM merge_weather_readings
UNION ALL SELECT 'stations', count(*) FROM station_dimension
UNION ALL SELECT 'transport_weather_joined', count(*) FROM sql_weather_joined_view
