WITH fates AS (
    SELECT
        city,
        CASE
            WHEN operating_day || journey_ref || station_id || city IS NULL
                OR collection_timestamp IS NULL OR scheduled_departure IS NULL THEN 'missing'
            WHEN estimated_departure IS NULL THEN 'unestimated'
            WHEN epoch_us(scheduled_departure) - epoch_us(collection_timestamp) NOT BETWEEN 300000000 AND 900000000
                THEN 'outside'
            ELSE 'eligible'
        END AS fate
    FROM departure_snapshots
)
SELECT
    city,
    count(*) AS raw_rows,
    count(*) FILTER (fate = 'missing') AS missing_fields,
    count(*) FILTER (fate = 'unestimated') AS no_estimate,
    count(*) FILTER (fate = 'outside') AS outside_window,
    count(*) FILTER (fate = 'eligible') - coalesce(max(kept), 0) AS superseded,
    coalesce(max(kept), 0) AS selected
FROM fates LEFT JOIN (SELECT city, count(*) AS kept FROM select_departure_observations GROUP BY city) USING (city)
GROUP BY city
