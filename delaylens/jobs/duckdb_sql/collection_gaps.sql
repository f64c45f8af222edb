WITH seen AS (
    SELECT station_id, list_sort(list(DISTINCT floor(epoch_us(collection_timestamp) / 18e8)::BIGINT)) AS slots
    FROM departure_snapshots
    WHERE collection_timestamp IS NOT NULL
    GROUP BY station_id
), stepped AS (
    SELECT *, [slots[i + 1] - slots[i] - 1 FOR i IN range(1, len(slots))] AS missed FROM seen
)
SELECT
    station_id, len(slots) AS half_hours_seen, slots[-1] - slots[1] + 1 - len(slots) AS half_hours_missed,
    len([n FOR n IN missed IF n > 0]) AS gaps, coalesce(list_max(missed), 0) AS longest_gap_half_hours
FROM stepped
