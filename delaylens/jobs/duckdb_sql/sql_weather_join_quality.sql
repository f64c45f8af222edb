SELECT
    city, count(*) AS transport_observations, count(reference_timestamp) AS weather_matches,
    100 * avg(weather_matched::INT) AS weather_match_rate_pct,
    avg(weather_time_gap_minutes) AS avg_weather_gap_min, max(weather_time_gap_minutes) AS max_weather_gap_min
FROM build_analysis_dataset
GROUP BY ALL
