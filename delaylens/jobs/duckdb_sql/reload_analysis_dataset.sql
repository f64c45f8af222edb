SELECT
    operating_day, journey_ref, station_id, city, transport_mode, train_number, origin, destination,
    collection_timestamp, scheduled_departure, reference_timestamp, predicted_delay_minutes, is_predicted_delayed_5min,
    weather_matched, temperature_c, precipitation_mm_10min, relative_humidity_pct, wind_speed_kmh_10min, wind_gust_kmh,
    station_pressure_hpa, date, hour, weekday
FROM build_analysis_dataset
