-- Stored rows of each table and date after two deliveries, each followed by a compaction.
WITH c AS (
  SELECT *, string_split(body, chr(10)) AS parts, client_addr = (SELECT max(client_addr) FROM captures) AS late
  FROM captures WHERE body IS NOT NULL
), l AS (
  SELECT kind, late, epoch_us(at_time) // 86400000000 AS day, i - 1 AS seq, regexp_replace(parts[i], '\r$', '') AS line
  FROM (SELECT *, unnest(generate_series(1, len(parts))) AS i FROM c)
  WHERE NOT (body LIKE '%' || chr(10) AND i = len(parts))
), f AS (
  SELECT *, regexp_split_to_array(regexp_replace(line, '^ +', ''), ' +') AS a FROM l
), routed AS (
  SELECT day, late, CASE
    WHEN kind = 'satellite' AND regexp_matches(line, '^(Sun|Mon|Tue|Wed|Thu|Fri|Sat)') THEN 'satellite_pass_predictions'
    WHEN kind = 'satellite' AND regexp_matches(line, '^(Alt|Az|Range|Rate|144MHzDoppler|440MHzDoppler|1.3GHzDoppler|10GHzDoppler|NextRiseIn|NextSetIn)')
      THEN 'satellite_metrics'
    WHEN kind = 'dx' AND regexp_matches(line, '^(DX_prefix|DX_path_SP|DX_path_LP|DX_time|DX_tz|DX_lat|DX_lng|DX_grid|DX_MoonAz|DX_MoonEl|DX_MoonRise|DX_MoonSet|DX_MoonVel|DX_SunAz|DX_SunEl|DX_SunRise|DX_SunSet|DX_WxTemp|DX_WxPressure|DX_WxHumidity|DX_WxWindSpd|DX_WxWindDir|DX_WxClouds|DX_WxCondx|DX_WxFrom)')
      THEN 'dx_metrics'
    WHEN kind = 'livespots' AND seq > 0 AND len(a) = 10
        AND regexp_full_match(a[1], '[+-]?[0-9]+') AND TRY_CAST(a[1] AS INTEGER) IS NOT NULL
        AND regexp_full_match(a[10], '[+-]?[0-9]+') AND TRY_CAST(a[10] AS INTEGER) IS NOT NULL
        AND regexp_full_match(a[9], '[+-]?[0-9]+') AND TRY_CAST(a[9] AS BIGINT) IS NOT NULL
        AND regexp_full_match(a[7], '[+-]?([0-9]{1,12}(\.[0-9]{0,6})?|\.[0-9]{1,6})')
        AND regexp_full_match(a[8], '[+-]?([0-9]{1,12}(\.[0-9]{0,6})?|\.[0-9]{1,6})')
      THEN 'livespots' END AS table_name
  FROM f
)
SELECT table_name, CAST(make_timestamp(day * 86400000000) AS DATE) AS at_date, count(*) AS n,
       count(*) FILTER (late) AS late_n,
       CASE WHEN day + 8 <= (SELECT epoch_us(max(at_time)) // 86400000000 + 1 FROM captures)
            THEN count(DISTINCT late) ELSE 0 END AS compactions
FROM routed WHERE table_name IS NOT NULL GROUP BY table_name, day
