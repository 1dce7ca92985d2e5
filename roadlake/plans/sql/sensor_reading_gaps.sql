WITH {{decoded_messages}},
d AS (SELECT DISTINCT sensor_id, event_ts FROM accepted WHERE sensor_id IS NOT NULL),
p AS (SELECT sensor_id, lag(event_ts) OVER (PARTITION BY sensor_id ORDER BY event_ts) AS gap_start, event_ts AS gap_end FROM d)
SELECT sensor_id, gap_start, gap_end, date_diff('microsecond', gap_start, gap_end) / 60000000.0 AS gap_minutes
FROM p WHERE gap_start IS NOT NULL AND date_diff('microsecond', gap_start, gap_end) > 15 * 60000000
