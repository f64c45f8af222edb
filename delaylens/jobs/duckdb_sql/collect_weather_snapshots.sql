SELECT
    file_path, weather_source_batch AS batch_id,
    * EXCLUDE (file_path, weather_source_batch, line_number, has_core_column, present),
    if(present = 4, 'latest_core_complete', 'latest_best_available') AS weather_selection_method,
    present = 4 AS weather_core_complete,
    present::INT AS weather_core_parameter_count,
    (epoch_us(collection_timestamp) - epoch_us(reference_timestamp)) / 6e7 AS weather_age_minutes
FROM (
    SELECT
        *, list_count([temperature_c, precipitation_mm_10min, relative_humidity_pct, wind_speed_kmh_10min]) AS present
    FROM weather_file_lines
    WHERE has_core_column
)
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY present DESC, reference_timestamp DESC, line_number DESC) = 1
