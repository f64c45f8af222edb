WITH named AS (
    SELECT
        station_id, station_type,
        [
            replace(replace(replace(translate(lower(name), ' /éèà,', '__eea'), 'ü', 'ue'), 'ö', 'oe'), 'ä', 'ae')
            FOR name IN [city, station_name]
        ] AS safe
    FROM stops
)
SELECT
    batch_id || '/' || safe[1] || '_' || station_type || '_' || safe[2] || '.xml' AS file_path,
    last(request_id ORDER BY collection_timestamp, request_id) AS request_id,
    count(*) AS responses,
    last(strlen(body) ORDER BY collection_timestamp, request_id) AS byte_count
FROM board_responses JOIN named USING (station_id)
WHERE http_status = 200 AND body IS NOT NULL
GROUP BY 1
