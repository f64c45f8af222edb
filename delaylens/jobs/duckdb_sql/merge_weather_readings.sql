SELECT *
FROM weather_candidates
QUALIFY row_number() OVER (
    PARTITION BY city, weather_station_abbr, reference_timestamp
    ORDER BY
        list_count([
            temperature_c, precipitation_mm_10min, relative_humidity_pct, wind_speed_kmh_10min, wind_gust_kmh,
            station_pressure_hpa
        ]) DESC,
        weather_source_type DESC, weather_source_batch DESC, temperature_c, precipitation_mm_10min,
        relative_humidity_pct, wind_speed_kmh_10min, wind_gust_kmh, station_pressure_hpa, weather_station_name
) = 1
