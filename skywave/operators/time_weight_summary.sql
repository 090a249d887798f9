-- Per city and day: first and last time, area2 (value x seconds), span and the mean.
WITH r AS (
  SELECT d_city, at_time, seq,
         round(TRY_CAST(replace(d_value, ' F', '') AS DECIMAL(38,18)), 1) AS v
  FROM dx_metrics WHERE d_name = 'DX_WxTemp' AND d_value LIKE '% F'
), t AS (
  SELECT make_timestamp(epoch_us(at_time) - epoch_us(at_time) % 86400000000) AS time_bucket_1d,
         d_city, epoch_us(at_time) AS ts, seq, CAST(v * 10 AS BIGINT) AS v10
  FROM r WHERE abs(v) <= 999.9
), w AS (
  SELECT *, lag(v10) OVER p AS pv, lag(ts) OVER p AS pt
  FROM t WINDOW p AS (PARTITION BY time_bucket_1d, d_city ORDER BY ts, seq, v10)
), g AS (
  SELECT time_bucket_1d, d_city, min(ts) AS ft, max(ts) AS lt,
         coalesce(sum((pv + v10) * (ts - pt)), 0) AS area, max(ts) - min(ts) AS span
  FROM w GROUP BY time_bucket_1d, d_city
)
SELECT time_bucket_1d, d_city, make_timestamp(ft) AS first_time, make_timestamp(lt) AS last_time,
       CAST(CAST(area AS DECIMAL(38,0)) / 10000000 AS DECIMAL(38,6)) AS area2,
       CAST(CAST(span AS DECIMAL(18,0)) / 1000000 AS DECIMAL(18,6)) AS span_s,
       CASE WHEN span > 0 THEN CAST(sign(area) * ((2 * abs(area) + 2 * span) // (4 * span)) / 10
                                   AS DECIMAL(4,1)) END AS twa_temp
FROM g
