SELECT * EXCLUDE (file_path, weather_source_batch), 'raw' AS weather_source_type, weather_source_batch
FROM load_weather_files
UNION ALL
SELECT
    city, weather_station_abbr, weather_station_name, reference_timestamp,
    if(isfinite(temperature_c), temperature_c, NULL),
    if(isfinite(precipitation_mm_10min), precipitation_mm_10min, NULL),
    if(isfinite(relative_humidity_pct), relative_humidity_pct, NULL),
    if(isfinite(wind_speed_kmh_10min), wind_speed_kmh_10min, NULL),
    if(isfinite(wind_gust_kmh), wind_gust_kmh, NULL),
    if(isfinite(station_pressure_hpa), station_pressure_hpa, NULL),
    'snapshot', batch_id
FROM weather_snapshots
WHERE reference_timestamp IS NOT NULL
