-- Range readings during each distinct predicted pass.
WITH clocks AS (
  SELECT p_sat_name AS sat_name, epoch_us(at_time) // 86400000000 AS day,
         list_position(['Sun', 'Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat'], p_day) - 1 AS dow,
         TRY_CAST('0' || trim(split_part(p_rise_time, 'h', 1), ' ') AS INT) AS rise_h,
         TRY_CAST('0' || trim(split_part(p_rise_time, 'h', 2), ' ') AS INT) AS rise_m,
         TRY_CAST('0' || trim(split_part(p_set_time, 'h', 1), ' ') AS INT) AS set_h,
         TRY_CAST('0' || trim(split_part(p_set_time, 'h', 2), ' ') AS INT) AS set_m
  FROM satellite_pass_predictions
  WHERE p_sat_name IS NOT NULL AND p_day IN ('Sun', 'Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat')
    AND trim(p_rise_time, ' ') <> '' AND trim(p_set_time, ' ') <> ''
    AND regexp_full_match(p_rise_time, ' *[0-9]* *(h *[0-9]* *(h.*)?)?', 's')
    AND regexp_full_match(p_set_time, ' *[0-9]* *(h *[0-9]* *(h.*)?)?', 's')
), minutes AS (
  SELECT sat_name, (day + (dow - (day + 4) % 7 + 7) % 7) * 1440 + rise_h * 60 + rise_m AS rise,
         (set_h * 60 + set_m - rise_h * 60 - rise_m + 1440) % 1440 AS lasts
  FROM clocks WHERE rise_h <= 23 AND set_h <= 23 AND rise_m <= 59 AND set_m <= 59
), passes AS (
  SELECT DISTINCT sat_name, rise * 60000000 AS rise, (rise + lasts) * 60000000 AS fall FROM minutes
), readings AS (
  SELECT m_sat_name, epoch_us(at_time) AS at_us, TRY_CAST(replace(m_value, ' km', '') AS DECIMAL(18,6)) AS range_km
  FROM satellite_metrics
  WHERE m_name = 'Range' AND regexp_full_match(replace(m_value, ' km', ''), '[0-9.]+')
)
SELECT sat_name, make_timestamp(rise::BIGINT) AS rise_at, make_timestamp(fall::BIGINT) AS set_at,
       count(range_km) AS readings, min(range_km) AS min_range,
       make_timestamp(arg_min(at_us, {'km': range_km, 'at': at_us})) AS closest_at
FROM passes LEFT JOIN readings
  ON m_sat_name = sat_name AND at_us BETWEEN rise AND fall AND range_km IS NOT NULL
GROUP BY sat_name, rise, fall
