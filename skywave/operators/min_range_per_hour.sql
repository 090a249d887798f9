-- Smallest valid Range per satellite and UTC hour.
WITH valid AS (
  SELECT make_timestamp(epoch_us(at_time) - epoch_us(at_time) % 3600000000) AS time_bucket_1h,
         m_sat_name AS sat_name,
         TRY_CAST(replace(m_value, ' km', '') AS DECIMAL(18,6)) AS range_km
  FROM satellite_metrics
  WHERE m_name = 'Range' AND m_value IS NOT NULL
    AND regexp_full_match(replace(m_value, ' km', ''), '[0-9.]+')
)
SELECT time_bucket_1h, sat_name, min(range_km) AS min_range
FROM valid WHERE range_km IS NOT NULL
GROUP BY time_bucket_1h, sat_name
