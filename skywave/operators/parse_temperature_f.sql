-- Each DX_WxTemp reading typed: Fahrenheit to tenths, or NULL.
WITH r AS (
  SELECT at_time, seq, d_city, d_value,
         coalesce(d_value LIKE '% F', false) AS is_fahrenheit,
         round(TRY_CAST(replace(d_value, ' F', '') AS DECIMAL(38,18)), 1) AS v
  FROM dx_metrics WHERE d_name = 'DX_WxTemp'
)
SELECT at_time, seq, d_city, d_value, is_fahrenheit,
       CASE WHEN is_fahrenheit AND abs(v) <= 999.9 THEN CAST(v AS DECIMAL(4,1)) END AS temp_f
FROM r
