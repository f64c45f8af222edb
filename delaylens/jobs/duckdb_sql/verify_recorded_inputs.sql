SELECT
    file_path,
    CASE WHEN r.sha256 IS NULL THEN 'added' WHEN content IS NULL THEN 'removed' ELSE 'changed' END AS status,
    r.sha256 AS recorded_sha256, sha256(content) AS current_sha256
FROM recorded_inputs r FULL JOIN input_files USING (file_path)
WHERE r.sha256 IS DISTINCT FROM sha256(content)
