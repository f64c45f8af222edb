SELECT batch_id, collection_timestamp, timezone('Europe/Zurich', collection_timestamp)::DATE AS collection_date
FROM select_departure_observations
