-- Only ASCII fields are used, so a file that is not UTF-8 can be read from its escaped form.
WITH texts AS (
    SELECT
        file_path, collection_timestamp,
        split_part(file_path, '/', 1) AS weather_source_batch,
        upper(split_part(split_part(file_path, '/', 2)[:-5], '_', 1)) AS weather_station_abbr,
        coalesce(
            try(decode(content)),
            replace(
                replace(replace(replace(content::VARCHAR, '\x0A', chr(10)), '\x0D', ''), '\x22', '"'), '\x27', chr(39)
            )
        ) AS text
    FROM weather_files
    WHERE regexp_full_match(file_path, '[^/]+/[^/]*\.csv')
), files AS (
    SELECT
        * EXCLUDE (text),
        regexp_extract_all(ltrim(text, chr(65279)), '[^\r\n]+') AS lines,
        [trim(name, ' "' || chr(39)) FOR name IN string_split(lines[1], ';')] AS header
    FROM texts JOIN weather_stations USING (weather_station_abbr)
), records AS (
    SELECT * EXCLUDE (lines), unnest(lines[2:]) AS record, generate_subscripts(lines[2:], 1) AS line_number FROM files
), parsed AS (
    SELECT
        *,
        [trim(field, '"') FOR field IN string_split(record, ';')] AS fields,
        fields[coalesce(list_position(header, 'reference_timestamp'), list_position(header, 'REFERENCE_TS'))]
            AS time_text,
        [if(isfinite(TRY_CAST(field AS DOUBLE)), TRY_CAST(field AS DOUBLE), NULL) FOR field IN fields] AS numbers
    FROM records
)
SELECT
    file_path, weather_source_batch, collection_timestamp, line_number,
    list_has_any(header, ['tre200s0', 'rre150z0', 'ure200s0', 'fu3010z0']) AS has_core_column,
    city, weather_station_abbr, weather_station_name,
    timezone('UTC', try_strptime(time_text, '%d.%m.%Y %H:%M')) AS reference_timestamp,
    numbers[list_position(header, 'tre200s0')] AS temperature_c,
    numbers[list_position(header, 'rre150z0')] AS precipitation_mm_10min,
    numbers[list_position(header, 'ure200s0')] AS relative_humidity_pct,
    numbers[list_position(header, 'fu3010z0')] AS wind_speed_kmh_10min,
    numbers[list_position(header, 'fu3010z1')] AS wind_gust_kmh,
    numbers[list_position(header, 'prestas0')] AS station_pressure_hpa
FROM parsed
WHERE reference_timestamp IS NOT NULL
