WITH {{decoded_messages}},
d AS (
  SELECT *, (broker_ts AT TIME ZONE 'UTC')::DATE AS broker_date,
         value IS NOT NULL AND row_number() OVER (PARTITION BY value ORDER BY broker_ts, kafka_partition, kafka_offset) > 1 AS is_repeat
  FROM decoded
)
SELECT broker_date, count(*) AS received,
       count(*) FILTER (WHERE accepted) AS accepted,
       count(*) FILTER (WHERE reason = 'not_json') AS not_json,
       count(*) FILTER (WHERE reason = 'missing_zone') AS missing_zone,
       count(*) FILTER (WHERE reason = 'bad_event_time') AS bad_event_time,
       count(*) FILTER (WHERE is_repeat) AS repeated
FROM d GROUP BY broker_date
