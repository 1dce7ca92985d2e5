-- Decoded topic messages: typed reading fields, event_ts, reject reason.
_dm_text AS (
  SELECT kafka_partition, kafka_offset, broker_ts, value,
         try(decode(value)) AS text
  FROM sensor_messages
), _dm_obj AS (
  SELECT *,
         CASE WHEN json_valid(text) THEN CASE WHEN json_type(text::JSON) = 'OBJECT' THEN text::JSON END END AS j
  FROM _dm_text
), _dm_typed AS (
  SELECT kafka_partition, kafka_offset, broker_ts, value, text, j IS NOT NULL AS is_object,
    CASE WHEN json_type(j, '$.sensor_id') = 'VARCHAR' THEN json_extract_string(j, '$.sensor_id') END AS sensor_id,
    CASE WHEN json_type(j, '$.road_id') = 'VARCHAR' THEN json_extract_string(j, '$.road_id') END AS road_id,
    CASE WHEN json_type(j, '$.road_type') = 'VARCHAR' THEN json_extract_string(j, '$.road_type') END AS road_type,
    CASE WHEN json_type(j, '$.zone') = 'VARCHAR' THEN json_extract_string(j, '$.zone') END AS zone,
    CASE WHEN json_type(j, '$.vehicle_count') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(j, '$.vehicle_count')::BIGINT END AS vehicle_count,
    CASE WHEN json_type(j, '$.average_speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(j, '$.average_speed')::DOUBLE END AS average_speed,
    CASE WHEN json_type(j, '$.occupancy_rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(j, '$.occupancy_rate')::DOUBLE END AS occupancy_rate,
    CASE WHEN json_type(j, '$.event_time') = 'VARCHAR' THEN json_extract_string(j, '$.event_time') END AS event_time
  FROM _dm_obj
), _dm_ts AS (
  SELECT *,
    CASE WHEN regexp_matches(event_time, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?(?:Z|[+-]\d{2}:\d{2})?$')
      THEN try_strptime(
        regexp_extract(event_time, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
        coalesce(nullif(regexp_extract(event_time, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2})', 1), ''), '00:00') || ':' ||
        coalesce(nullif(regexp_extract(event_time, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:(\d{2})', 1), ''), '00') || '.' ||
        rpad(coalesce(regexp_extract(event_time, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}\.(\d{1,6})', 1), ''), 6, '0'),
        '%Y-%m-%d %H:%M:%S.%f')
    END AS event_ts
  FROM _dm_typed
), decoded AS (
  SELECT *,
    CASE WHEN NOT is_object THEN 'not_json'
         WHEN zone IS NULL OR regexp_matches(zone, '^\s*$') THEN 'missing_zone'
         WHEN event_ts IS NULL THEN 'bad_event_time' END AS reason,
    (NOT is_object OR zone IS NULL OR regexp_matches(zone, '^\s*$') OR event_ts IS NULL) = FALSE AS accepted
  FROM _dm_ts
), accepted AS (
  SELECT * FROM decoded WHERE accepted
)
