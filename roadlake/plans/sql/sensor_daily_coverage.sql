WITH {{decoded_messages}}
SELECT sensor_id, event_ts::DATE AS date, count(*) AS readings,
       count(DISTINCT date_trunc('minute', event_ts)) AS distinct_minutes,
       count(DISTINCT date_trunc('minute', event_ts)) / 1440.0 AS coverage
FROM accepted WHERE sensor_id IS NOT NULL GROUP BY sensor_id, event_ts::DATE
