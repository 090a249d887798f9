-- Hourly mean temperature per city, empty hours on the line between their neighbours.
WITH readings AS (
  SELECT d_city, epoch_us(at_time) // 3600000000 AS hour,
         round(TRY_CAST(replace(d_value, ' F', '') AS DECIMAL(38,18)), 1) AS v
  FROM dx_metrics WHERE d_name = 'DX_WxTemp' AND d_value LIKE '% F'
), hours AS (
  SELECT d_city, hour, count(*) AS n, sum(v)::DOUBLE / count(*) AS mean
  FROM readings WHERE abs(v) <= 999.9 GROUP BY d_city, hour
), spans AS (
  SELECT *, coalesce(lead(hour) OVER w - hour, 1) AS gap, coalesce(lead(mean) OVER w - mean, 0) AS rise
  FROM hours WINDOW w AS (PARTITION BY d_city ORDER BY hour)
), steps AS (
  SELECT *, unnest(range(0, gap)) AS step FROM spans
)
SELECT make_timestamp((hour + step) * 3600000000) AS time_bucket_1h, d_city,
       CASE WHEN step = 0 THEN n ELSE 0 END AS readings, mean + rise * step / gap AS temp_f
FROM steps
