SELECT file_path, sha256(content) AS sha256 FROM input_files
