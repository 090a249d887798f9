-- Per UTC day and city: count, low, high and half-up mean (two decimals) of pressure,
-- humidity and wind-speed readings whose text is a number followed by its unit.
WITH r AS (
  SELECT make_timestamp(epoch_us(at_time) - epoch_us(at_time) % 86400000000) AS time_bucket_1d,
         d_city,
         CASE d_name WHEN 'DX_WxPressure' THEN 'pressure_hpa' WHEN 'DX_WxHumidity' THEN 'humidity_pct'
                     ELSE 'wind_mps' END AS metric,
         TRY_CAST(CASE
           WHEN d_name = 'DX_WxPressure' AND regexp_full_match(d_value, '[0-9.]+ hPa') THEN left(d_value, length(d_value) - 4)
           WHEN d_name = 'DX_WxHumidity' AND regexp_full_match(d_value, '[0-9.]+') THEN d_value
           WHEN d_name = 'DX_WxWindSpd' AND regexp_full_match(d_value, '[0-9.]+ m/s') THEN left(d_value, length(d_value) - 4)
         END AS DECIMAL(8, 2)) AS v
  FROM dx_metrics
  WHERE d_name IN ('DX_WxPressure', 'DX_WxHumidity', 'DX_WxWindSpd')
), u AS (
  SELECT * FROM r WHERE v IS NOT NULL AND (metric <> 'humidity_pct' OR v <= 100)
), g AS (
  SELECT time_bucket_1d, d_city,
    count(v) FILTER (WHERE metric = 'pressure_hpa') AS pressure_hpa_n,
    min(v) FILTER (WHERE metric = 'pressure_hpa') AS pressure_hpa_low,
    max(v) FILTER (WHERE metric = 'pressure_hpa') AS pressure_hpa_high,
    sum(CAST(v * 100 AS HUGEINT)) FILTER (WHERE metric = 'pressure_hpa') AS p_cents,
    count(v) FILTER (WHERE metric = 'humidity_pct') AS humidity_pct_n,
    min(v) FILTER (WHERE metric = 'humidity_pct') AS humidity_pct_low,
    max(v) FILTER (WHERE metric = 'humidity_pct') AS humidity_pct_high,
    sum(CAST(v * 100 AS HUGEINT)) FILTER (WHERE metric = 'humidity_pct') AS h_cents,
    count(v) FILTER (WHERE metric = 'wind_mps') AS wind_mps_n,
    min(v) FILTER (WHERE metric = 'wind_mps') AS wind_mps_low,
    max(v) FILTER (WHERE metric = 'wind_mps') AS wind_mps_high,
    sum(CAST(v * 100 AS HUGEINT)) FILTER (WHERE metric = 'wind_mps') AS w_cents
  FROM u GROUP BY time_bucket_1d, d_city
)
SELECT time_bucket_1d, d_city,
  pressure_hpa_n, pressure_hpa_low, pressure_hpa_high,
  CAST((2 * p_cents + pressure_hpa_n) // (2 * pressure_hpa_n) AS DECIMAL(18, 0)) / 100 AS pressure_hpa_mean,
  humidity_pct_n, humidity_pct_low, humidity_pct_high,
  CAST((2 * h_cents + humidity_pct_n) // (2 * humidity_pct_n) AS DECIMAL(18, 0)) / 100 AS humidity_pct_mean,
  wind_mps_n, wind_mps_low, wind_mps_high,
  CAST((2 * w_cents + wind_mps_n) // (2 * wind_mps_n) AS DECIMAL(18, 0)) / 100 AS wind_mps_mean
FROM g
