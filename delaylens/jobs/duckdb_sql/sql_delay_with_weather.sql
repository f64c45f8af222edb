SELECT
    city, transport_mode, count(*) AS observations, avg(predicted_delay_minutes) AS avg_predicted_delay_min,
    avg(temperature_c) AS avg_temperature_c, avg(precipitation_mm_10min) AS avg_precipitation_mm_10min,
    avg(relative_humidity_pct) AS avg_relative_humidity_pct, avg(wind_speed_kmh_10min) AS avg_wind_speed_kmh_10min
FROM build_analysis_dataset
WHERE weather_matched
GROUP BY ALL
