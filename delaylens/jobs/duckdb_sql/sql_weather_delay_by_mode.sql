SELECT
    transport_mode, count(*) AS observations, avg(predicted_delay_minutes) AS avg_delay_min,
    avg(temperature_c) AS avg_temperature_c, avg(precipitation_mm_10min) AS avg_precipitation_mm_10min,
    avg(wind_speed_kmh_10min) AS avg_wind_speed_kmh
FROM build_analysis_dataset
WHERE weather_matched
GROUP BY ALL
