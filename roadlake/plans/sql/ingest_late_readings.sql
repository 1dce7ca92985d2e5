WITH {{decoded_messages}}
SELECT event_ts::DATE AS date, replace(zone, ' ', '_') AS zone, count(*) AS lines,
       count(*) FILTER (WHERE (broker_ts AT TIME ZONE 'UTC')::DATE > event_ts::DATE) AS late_lines
FROM accepted GROUP BY ALL
