SELECT
    p.event_id, p.user_id, p.ts, v.event_id AS view_event_id, v.ts AS view_ts, v.ts IS NOT NULL AS matched,
    (epoch_us(p.ts) - epoch_us(v.ts)) / 6e7 AS gap_minutes
FROM (SELECT *, row_number() OVER () AS purchase FROM events WHERE event_type = 'purchase') p
LEFT JOIN events v
    ON v.event_type = 'view' AND v.user_id = p.user_id AND v.ts BETWEEN p.ts - INTERVAL 1440 MINUTE AND p.ts
QUALIFY row_number() OVER (PARTITION BY purchase ORDER BY v.ts DESC, v.event_id DESC) = 1
