-- Monthly Fahrenheit statistics per city, taken from the readings directly.
WITH t AS (
  SELECT date_trunc('month', at_time) AS month_start, d_city, epoch_us(at_time) AS ts, seq,
         CAST(round(TRY_CAST(replace(d_value, ' F', '') AS DECIMAL(38,18)), 1) * 10 AS HUGEINT) AS v10
  FROM dx_metrics
  WHERE d_name = 'DX_WxTemp' AND d_value LIKE '% F'
    AND abs(round(TRY_CAST(replace(d_value, ' F', '') AS DECIMAL(38,18)), 1)) <= 999.9
), w AS (
  SELECT *, (lag(v10) OVER p + v10) * (ts - lag(ts) OVER p) AS area
  FROM t WINDOW p AS (PARTITION BY month_start, d_city ORDER BY ts, seq, v10)
), g AS (
  SELECT month_start, d_city, count(DISTINCT ts // 86400000000) AS days, count(*) AS n,
         sum(area) AS area, max(ts) - min(ts) AS span, min(v10) AS lo, max(v10) AS hi
  FROM w GROUP BY ALL
)
SELECT month_start, d_city, days, n AS count_m,
       CASE WHEN span > 0 THEN CAST(sign(area) * ((2 * abs(area) + 2 * span) // (4 * span)) / 10 AS DECIMAL(4,1)) END AS twa_temp,
       CAST(lo / 10 AS DECIMAL(4,1)) AS low_temp_f, CAST(hi / 10 AS DECIMAL(4,1)) AS high_temp_f
FROM g
