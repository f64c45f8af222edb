WITH labelled AS (
    SELECT d.* REPLACE (hour::DOUBLE AS hour, weekend::INT::DOUBLE AS weekend), split
    FROM build_analysis_dataset d JOIN chronological_holdout USING (operating_day, journey_ref, station_id)
), labels AS (
    SELECT * FROM labelled
    UNPIVOT INCLUDE NULLS (label FOR feature IN (city, transport_mode, station_type, product_category, weekday))
), vocabulary AS (
    SELECT
        feature, label,
        row_number() OVER (PARTITION BY feature ORDER BY label) - 1 AS place,
        row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, label) = 1 AS is_commonest
    FROM labels
    WHERE split = 'train' AND label IS NOT NULL
    GROUP BY feature, label
), numbers AS (
    SELECT
        *,
        coalesce(number, median(number) FILTER (split = 'train') OVER (PARTITION BY feature)) AS filled,
        if(split = 'train', filled, NULL) AS known
    FROM labelled
    UNPIVOT INCLUDE NULLS (
        number FOR feature IN (
            hour, weekend, temperature_c, precipitation_mm_10min, relative_humidity_pct, wind_speed_kmh_10min,
            wind_gust_kmh, station_pressure_hpa
        )
    )
), encoded AS (
    SELECT operating_day, journey_ref, station_id, split, l.feature, place::DOUBLE AS code
    FROM labels l JOIN vocabulary v ON l.feature = v.feature AND coalesce(l.label = v.label, is_commonest)
    UNION ALL
    SELECT
        operating_day, journey_ref, station_id, split, feature,
        (coalesce(filled, 0) - coalesce(avg(known) OVER own, 0))
            / if(min(known) OVER own < max(known) OVER own, stddev_pop(known) OVER own, 1)
    FROM numbers
    WINDOW own AS (PARTITION BY feature)
)
SELECT
    operating_day, journey_ref, station_id, split,
    max(code) FILTER (feature = 'city')::INT AS city_index,
    max(code) FILTER (feature = 'transport_mode')::INT AS transport_mode_index,
    max(code) FILTER (feature = 'station_type')::INT AS station_type_index,
    max(code) FILTER (feature = 'product_category')::INT AS product_category_index,
    max(code) FILTER (feature = 'weekday')::INT AS weekday_index,
    max(code) FILTER (feature = 'hour') AS hour_z,
    max(code) FILTER (feature = 'weekend') AS weekend_z,
    max(code) FILTER (feature = 'temperature_c') AS temperature_z,
    max(code) FILTER (feature = 'precipitation_mm_10min') AS precipitation_z,
    max(code) FILTER (feature = 'relative_humidity_pct') AS humidity_z,
    max(code) FILTER (feature = 'wind_speed_kmh_10min') AS wind_speed_z,
    max(code) FILTER (feature = 'wind_gust_kmh') AS wind_gust_z,
    max(code) FILTER (feature = 'station_pressure_hpa') AS pressure_z
FROM encoded
GROUP BY ALL
