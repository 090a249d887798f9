-- Merged passes of each satellite in absolute time.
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
), marked AS (
  SELECT sat_name, rise, rise + lasts AS fall,
         coalesce(rise > max(rise + lasts) OVER (PARTITION BY sat_name ORDER BY rise, lasts
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS starts
  FROM minutes
), numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY sat_name ORDER BY rise, fall ROWS UNBOUNDED PRECEDING) AS pass
  FROM marked
)
SELECT sat_name, make_timestamp((min(rise) * 60000000)::BIGINT) AS rise_at,
       make_timestamp((max(fall) * 60000000)::BIGINT) AS set_at, count(*) AS predictions
FROM numbered GROUP BY sat_name, pass
