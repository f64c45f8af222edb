SELECT group_variable, group_value, delay
FROM (SELECT transport_mode, city, predicted_delay_minutes AS delay FROM select_departure_observations)
UNPIVOT (group_value FOR group_variable IN (transport_mode, city))
