WITH {{decoded_messages}}
SELECT kafka_partition, kafka_offset, event_ts, hour(event_ts)::INTEGER AS hour,
       CASE WHEN hour(event_ts) BETWEEN 7 AND 9 OR hour(event_ts) BETWEEN 17 AND 19 THEN 'peak'
            WHEN hour(event_ts) BETWEEN 10 AND 16 THEN 'day'
            ELSE 'night' END AS period_of_day
FROM accepted
