SELECT
    input_group, count(file_path) AS entries, count(*) FILTER (octet_length(content) = 0) AS empty_files,
    max(file_path) FILTER (is_snapshot) AS newest_snapshot, entries > 0 AND empty_files = 0 AS ready
FROM (VALUES ('departures'), ('weather')) AS kinds (input_group) LEFT JOIN input_files USING (input_group)
GROUP BY input_group
UNION ALL
SELECT 'coordinates', count(*), 0, NULL, count(*) > 0 FROM hub_coordinates
