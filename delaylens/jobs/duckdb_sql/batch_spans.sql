SELECT batch_id, min(collection_timestamp) AS begins, max(collection_timestamp) AS ends
FROM collection_times
WHERE batch_id IS NOT NULL
GROUP BY batch_id
