-- Raw lake lines read as typed readings; zone and date from the directory.
_lr_obj AS (
  SELECT date, zone, file_name, line,
         CASE WHEN json_valid(line) THEN CASE WHEN json_type(line::JSON) = 'OBJECT' THEN line::JSON END END AS j
  FROM raw_lines
  WHERE NOT regexp_matches(line, '^\s*$')
), _lr_typed AS (
  SELECT date, zone, file_name,
    CASE WHEN json_type(j, '$.sensor_id') = 'VARCHAR' THEN json_extract_string(j, '$.sensor_id') END AS sensor_id,
    CASE WHEN json_type(j, '$.road_id') = 'VARCHAR' THEN json_extract_string(j, '$.road_id') END AS road_id,
    CASE WHEN json_type(j, '$.road_type') = 'VARCHAR' THEN json_extract_string(j, '$.road_type') END AS road_type,
    CASE WHEN json_type(j, '$.vehicle_count') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(j, '$.vehicle_count')::BIGINT END AS vehicle_count,
    CASE WHEN json_type(j, '$.average_speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(j, '$.average_speed')::DOUBLE END AS average_speed,
    CASE WHEN json_type(j, '$.occupancy_rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(j, '$.occupancy_rate')::DOUBLE END AS occupancy_rate,
    CASE WHEN json_type(j, '$.event_time') = 'VARCHAR' THEN json_extract_string(j, '$.event_time') END AS event_time
  FROM _lr_obj
), lake AS (
  SELECT *,
    CASE WHEN regexp_matches(event_time, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?(?:Z|[+-]\d{2}:\d{2})?$')
      THEN try_strptime(
        regexp_extract(event_time, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
        coalesce(nullif(regexp_extract(event_time, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2})', 1), ''), '00:00') || ':' ||
        coalesce(nullif(regexp_extract(event_time, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:(\d{2})', 1), ''), '00') || '.' ||
        rpad(coalesce(regexp_extract(event_time, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}\.(\d{1,6})', 1), ''), 6, '0'),
        '%Y-%m-%d %H:%M:%S.%f')
    END AS event_ts
  FROM _lr_typed
)
