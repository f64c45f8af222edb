SELECT file_path, content, if(file_path ^@ 'departure', 'departures', 'weather') AS input_group, true AS is_snapshot
FROM snapshot_files
WHERE regexp_full_match(file_path, '(departure|weather)_snapshot_[^/]*\.csv')
UNION ALL
SELECT file_path, content, 'weather', false FROM weather_files WHERE regexp_full_match(file_path, '[^/]+/[^/]*\.csv')
