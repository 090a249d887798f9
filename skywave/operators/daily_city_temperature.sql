-- Daily Fahrenheit statistics per city from seven months before the newest reading,
-- in exact integer tenths and microseconds, rounded half away from zero once.
WITH r AS (
  SELECT d_city, at_time, seq,
         round(TRY_CAST(replace(d_value, ' F', '') AS DECIMAL(38,18)), 1) AS v
  FROM dx_metrics
  WHERE d_name = 'DX_WxTemp' AND d_value LIKE '% F'
    AND at_time >= (SELECT max(at_time) FROM dx_metrics) - INTERVAL 7 MONTH
), t AS (
  SELECT make_timestamp(epoch_us(at_time) - epoch_us(at_time) % 86400000000) AS time_bucket_1d,
         d_city, epoch_us(at_time) AS ts, seq, CAST(v * 10 AS BIGINT) AS v10
  FROM r WHERE abs(v) <= 999.9
), w AS (
  SELECT *, lag(v10) OVER p AS pv, lag(ts) OVER p AS pt
  FROM t WINDOW p AS (PARTITION BY time_bucket_1d, d_city ORDER BY ts, seq, v10)
), g AS (
  SELECT time_bucket_1d, d_city, count(*) AS n, sum(v10) AS s, min(v10) AS lo, max(v10) AS hi,
         coalesce(sum((pv + v10) * (ts - pt)), 0) AS area, max(ts) - min(ts) AS span,
         arg_min(v10, (ts, seq, v10)) AS fv, arg_max(v10, (ts, seq, v10)) AS lv
  FROM w GROUP BY time_bucket_1d, d_city
)
SELECT time_bucket_1d, d_city, n AS count_d,
       CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) / 10 AS DECIMAL(4,1)) AS avg_temp_f,
       CASE WHEN span > 0 THEN CAST(sign(area) * ((2 * abs(area) + 2 * span) // (4 * span)) / 10
                                   AS DECIMAL(4,1)) END AS twa_temp,
       CAST(lo / 10 AS DECIMAL(4,1)) AS low_temp_f, CAST(hi / 10 AS DECIMAL(4,1)) AS high_temp_f,
       CAST(fv / 10 AS DECIMAL(4,1)) AS first_temp_f, CAST(lv / 10 AS DECIMAL(4,1)) AS last_temp_f
FROM g
ORDER BY time_bucket_1d DESC, d_city
