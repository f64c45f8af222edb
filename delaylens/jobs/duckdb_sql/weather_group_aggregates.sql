SELECT
    city, reference_timestamp, count(*) AS observations, avg(predicted_delay_minutes) AS mean_predicted_delay_minutes,
    temperature_c, precipitation_mm_10min, relative_humidity_pct, wind_speed_kmh_10min, wind_gust_kmh
FROM build_analysis_dataset
WHERE weather_matched
GROUP BY ALL
