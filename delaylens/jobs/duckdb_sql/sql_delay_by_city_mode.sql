SELECT
    city, transport_mode, count(*) AS observations, avg(predicted_delay_minutes) AS avg_predicted_delay_min,
    100 * avg(is_predicted_delayed_5min::INT) AS delayed_5min_share_pct
FROM select_departure_observations
GROUP BY ALL
