-- For each UTC hour, every satellite whose hourly minimum equals the hour's smallest.
WITH valid AS (
  SELECT make_timestamp(epoch_us(at_time) - epoch_us(at_time) % 3600000000) AS time_bucket_1h,
         m_sat_name AS sat_name,
         TRY_CAST(replace(m_value, ' km', '') AS DECIMAL(18,6)) AS range_km
  FROM satellite_metrics
  WHERE m_name = 'Range' AND m_value IS NOT NULL
    AND regexp_full_match(replace(m_value, ' km', ''), '[0-9.]+')
), per_sat AS (
  SELECT time_bucket_1h, sat_name, min(range_km) AS min_range
  FROM valid WHERE range_km IS NOT NULL GROUP BY time_bucket_1h, sat_name
), per_hour AS (
  SELECT time_bucket_1h, min(min_range) AS c_range FROM per_sat GROUP BY time_bucket_1h
)
SELECT s.time_bucket_1h, s.sat_name, s.min_range
FROM per_sat s JOIN per_hour h ON s.time_bucket_1h = h.time_bucket_1h AND s.min_range = h.c_range
ORDER BY s.time_bucket_1h DESC, s.sat_name
