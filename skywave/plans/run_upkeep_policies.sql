-- What three daily upkeep runs do, the last at the first midnight after the newest row.
WITH series AS (
  SELECT 'satellite_metrics' AS target, epoch_us(at_time) // 86400000000 AS day FROM satellite_metrics
  UNION ALL SELECT 'satellite_pass_predictions', epoch_us(at_time) // 86400000000 FROM satellite_pass_predictions
  UNION ALL SELECT 'dx_metrics', epoch_us(at_time) // 86400000000 FROM dx_metrics
  UNION ALL SELECT 'livespots', epoch_us(at_time) // 86400000000 FROM livespots
  UNION ALL SELECT 'ontheair', epoch_us(at_time) // 86400000000 FROM ontheair
), runs AS (
  SELECT newest + 1 - back AS run_day, back = 2 AS is_first
  FROM (SELECT max(day) AS newest, unnest([0, 1, 2]) AS back FROM series)
), dates AS (
  SELECT target, day, count(*) AS n FROM series GROUP BY target, day
), buckets AS (
  SELECT DISTINCT 'satellite_min_range_per_hour' AS target, epoch_us(at_time) // 3600000000 * 3600000000 AS t,
         m_sat_name AS part
  FROM satellite_metrics
  WHERE m_name = 'Range' AND regexp_full_match(replace(m_value, ' km', ''), '[0-9.]+')
    AND TRY_CAST(replace(m_value, ' km', '') AS DECIMAL(18,6)) IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'dx_metrics_city_avg_temp_f_per_day', epoch_us(at_time) // 86400000000 * 86400000000, d_city
  FROM dx_metrics
  WHERE d_name = 'DX_WxTemp' AND d_value LIKE '% F'
    AND abs(round(TRY_CAST(replace(d_value, ' F', '') AS DECIMAL(38,18)), 1)) <= 999.9
), done AS (
  SELECT run_day, target, 7 AS behind, count(*) FILTER (due) AS periods, coalesce(sum(n) FILTER (due), 0) AS n
  FROM (SELECT *, day + 8 = run_day OR (is_first AND day + 8 < run_day) AS due FROM runs, dates)
  GROUP BY run_day, target
  UNION ALL
  SELECT run_day, target, 1, count(DISTINCT t) FILTER (due), count(*) FILTER (due)
  FROM (SELECT *, t >= (run_day - 7) * 86400000000 AND t < (run_day - 1) * 86400000000 AS due FROM runs, buckets)
  GROUP BY run_day, target
)
SELECT make_timestamp(run_day * 86400000000) AS run_at, target, periods, n::BIGINT AS n,
       make_timestamp((run_day - behind) * 86400000000) AS done_until
FROM done
