SELECT collection_date, cutoff, count(batch_id) AS divided_batches, divided_batches = 0 AS is_safe
FROM (SELECT collection_date, min(collection_timestamp) AS cutoff FROM collection_times GROUP BY 1 ORDER BY 1 OFFSET 1)
LEFT JOIN batch_spans ON begins < cutoff AND cutoff <= ends
GROUP BY collection_date, cutoff
