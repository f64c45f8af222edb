SELECT * EXCLUDE (collection_timestamp, line_number, has_core_column) FROM weather_file_lines
