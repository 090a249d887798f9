-- Hourly rollup after a backfill at the newest row: buckets before that time less a day.
WITH valid AS (
  SELECT epoch_us(at_time) - epoch_us(at_time) % 3600000000 AS b, m_sat_name AS sat_name,
         TRY_CAST(replace(m_value, ' km', '') AS DECIMAL(18,6)) AS range_km
  FROM satellite_metrics
  WHERE m_name = 'Range' AND m_value IS NOT NULL
    AND regexp_full_match(replace(m_value, ' km', ''), '[0-9.]+')
), edges AS (
  SELECT (e - e % 3600000000) AS we,
         (s - s % 3600000000) + CASE WHEN s % 3600000000 = 0 THEN 0 ELSE 3600000000 END AS ws
  FROM (SELECT epoch_us(max(at_time)) - 86400000000 AS e,
               epoch_us(max(at_time)) - 7 * 86400000000 AS s FROM satellite_metrics)
), per_sat AS (
  SELECT b, sat_name, min(range_km) AS min_range FROM valid WHERE range_km IS NOT NULL GROUP BY ALL
)
SELECT make_timestamp(b) AS time_bucket_1h, sat_name, min_range FROM per_sat, edges WHERE b < we
