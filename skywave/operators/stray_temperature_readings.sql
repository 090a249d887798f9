-- Fahrenheit readings beside the median and spread of the city's readings three days around.
WITH r AS (
  SELECT row_number() OVER () AS id, at_time, seq, d_city,
         round(TRY_CAST(replace(d_value, ' F', '') AS DECIMAL(38,18)), 1) AS v
  FROM dx_metrics WHERE d_name = 'DX_WxTemp' AND d_value LIKE '% F'
), t AS (
  SELECT id, at_time, seq, d_city, CAST(v AS DECIMAL(9,4)) AS v FROM r WHERE abs(v) <= 999.9
), near AS (
  SELECT a.id, list_sort(list(b.v)) AS vs, count(*) AS n
  FROM t a JOIN t b ON a.d_city IS NOT DISTINCT FROM b.d_city
       AND b.at_time BETWEEN a.at_time - INTERVAL 3 DAY AND a.at_time + INTERVAL 3 DAY
  GROUP BY a.id
), m AS (
  SELECT id, n, vs, CAST((vs[(n + 1) // 2] + vs[n // 2 + 1]) / 2 AS DECIMAL(9,4)) AS median FROM near
), s AS (
  SELECT id, n, median, list_sort(list_transform(vs, lambda x: abs(x - median))) AS away FROM m
), d AS (
  SELECT id, n, median, CAST((away[(n + 1) // 2] + away[n // 2 + 1]) / 2 AS DECIMAL(9,4)) AS spread FROM s
)
SELECT at_time, seq, d_city, CAST(v AS DECIMAL(4,1)) AS temp_f, n AS neighbours,
       CAST(median AS DECIMAL(6,2)) AS median_f, CAST(spread AS DECIMAL(7,3)) AS spread_f,
       n >= 5 AND abs(v - median) > 5 * spread AS stray
FROM t JOIN d USING (id)
