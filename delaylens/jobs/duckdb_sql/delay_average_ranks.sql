SELECT
    operating_day, journey_ref, station_id, city, predicted_delay_minutes,
    count(*) OVER (PARTITION BY predicted_delay_minutes) AS tie_count,
    rank() OVER (ORDER BY predicted_delay_minutes) + (tie_count - 1) / 2 AS average_rank,
    rank() OVER (PARTITION BY city ORDER BY predicted_delay_minutes)
        + (count(*) OVER (PARTITION BY city, predicted_delay_minutes) - 1) / 2 AS city_average_rank
FROM select_departure_observations
