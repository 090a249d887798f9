-- Rows, first and last row and longest silence of each collector and UTC date.
WITH all_rows AS (
  SELECT client_addr, epoch_us(at_time) AS t, 1 AS series FROM satellite_metrics
  UNION ALL SELECT client_addr, epoch_us(at_time), 2 FROM satellite_pass_predictions
  UNION ALL SELECT client_addr, epoch_us(at_time), 3 FROM dx_metrics
  UNION ALL SELECT client_addr, epoch_us(at_time), 4 FROM livespots
  UNION ALL SELECT client_addr, epoch_us(at_time), 5 FROM ontheair
), gaps AS (
  SELECT *, t // 86400000000 AS day,
         t - lag(t) OVER (PARTITION BY client_addr, t // 86400000000 ORDER BY t) AS silence
  FROM all_rows
)
SELECT make_timestamp(day * 86400000000)::DATE AS at_date, client_addr,
       count(*) FILTER (series = 1) AS satellite_rows, count(*) FILTER (series = 2) AS pass_rows,
       count(*) FILTER (series = 3) AS city_rows, count(*) FILTER (series = 4) AS spot_rows,
       count(*) FILTER (series = 5) AS ontheair_rows,
       make_timestamp(min(t)) AS first_at, make_timestamp(max(t)) AS last_at,
       coalesce(max(silence), 0) // 1000000 AS longest_silence_s
FROM gaps GROUP BY day, client_addr
