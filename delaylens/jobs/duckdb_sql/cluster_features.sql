WITH numbers AS (
    SELECT
        operating_day, journey_ref, station_id, feature,
        coalesce(number, median(number) OVER (PARTITION BY feature)) AS filled
    FROM (
        SELECT *, sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos
        FROM build_analysis_dataset
    )
    UNPIVOT INCLUDE NULLS (
        number FOR feature IN (
            predicted_delay_minutes, hour_sin, hour_cos, temperature_c, precipitation_mm_10min, relative_humidity_pct,
            wind_speed_kmh_10min, wind_gust_kmh, station_pressure_hpa
        )
    )
), scores AS (
    SELECT
        *,
        if(stddev_pop(filled) OVER own >= 1e-12, (filled - avg(filled) OVER own) / stddev_pop(filled) OVER own, 0) AS z
    FROM numbers
    WINDOW own AS (PARTITION BY feature)
)
SELECT
    operating_day, journey_ref, station_id,
    max(z) FILTER (feature = 'predicted_delay_minutes') AS delay_z,
    max(z) FILTER (feature = 'hour_sin') AS hour_sin_z,
    max(z) FILTER (feature = 'hour_cos') AS hour_cos_z,
    max(z) FILTER (feature = 'temperature_c') AS temperature_z,
    max(z) FILTER (feature = 'precipitation_mm_10min') AS precipitation_z,
    max(z) FILTER (feature = 'relative_humidity_pct') AS humidity_z,
    max(z) FILTER (feature = 'wind_speed_kmh_10min') AS wind_speed_z,
    max(z) FILTER (feature = 'wind_gust_kmh') AS wind_gust_z,
    max(z) FILTER (feature = 'station_pressure_hpa') AS pressure_z
FROM scores
GROUP BY ALL
