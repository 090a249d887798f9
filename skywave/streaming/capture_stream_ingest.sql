-- Per-capture counts of what the capture stream has ingested: each capture exactly once.
WITH c AS (
  SELECT *, string_split(body, chr(10)) AS parts FROM captures WHERE body IS NOT NULL
), l AS (
  SELECT capture_id, kind, i - 1 AS seq, regexp_replace(parts[i], '\r$', '') AS line
  FROM (SELECT *, unnest(generate_series(1, len(parts))) AS i FROM c)
  WHERE NOT (body LIKE '%' || chr(10) AND i = len(parts))
), f AS (
  SELECT *, regexp_split_to_array(regexp_replace(line, '^ +', ''), ' +') AS a FROM l
), t AS (
  SELECT capture_id,
    CAST(kind = 'satellite' AND NOT regexp_matches(line, '^(Sun|Mon|Tue|Wed|Thu|Fri|Sat)')
         AND regexp_matches(line, '^(Alt|Az|Range|Rate|144MHzDoppler|440MHzDoppler|1.3GHzDoppler|10GHzDoppler|NextRiseIn|NextSetIn)') AS BIGINT) AS m,
    CAST(kind = 'satellite' AND regexp_matches(line, '^(Sun|Mon|Tue|Wed|Thu|Fri|Sat)') AS BIGINT) AS p,
    CAST(kind = 'dx' AND regexp_matches(line, '^(DX_prefix|DX_path_SP|DX_path_LP|DX_time|DX_tz|DX_lat|DX_lng|DX_grid|DX_MoonAz|DX_MoonEl|DX_MoonRise|DX_MoonSet|DX_MoonVel|DX_SunAz|DX_SunEl|DX_SunRise|DX_SunSet|DX_WxTemp|DX_WxPressure|DX_WxHumidity|DX_WxWindSpd|DX_WxWindDir|DX_WxClouds|DX_WxCondx|DX_WxFrom)') AS BIGINT) AS d,
    kind = 'livespots' AND seq > 0 AS spot_line,
    len(a) = 10
        AND regexp_full_match(a[1], '[+-]?[0-9]+') AND TRY_CAST(a[1] AS INTEGER) IS NOT NULL
        AND regexp_full_match(a[10], '[+-]?[0-9]+') AND TRY_CAST(a[10] AS INTEGER) IS NOT NULL
        AND regexp_full_match(a[9], '[+-]?[0-9]+') AND TRY_CAST(a[9] AS BIGINT) IS NOT NULL
        AND regexp_full_match(a[7], '[+-]?([0-9]{1,12}(\.[0-9]{0,6})?|\.[0-9]{1,6})')
        AND regexp_full_match(a[8], '[+-]?([0-9]{1,12}(\.[0-9]{0,6})?|\.[0-9]{1,6})') AS ok
  FROM f
), g AS (
  SELECT capture_id, sum(m) AS m, sum(p) AS p, sum(d) AS d,
         sum(CAST(spot_line AND ok AS BIGINT)) AS s, sum(CAST(spot_line AND NOT ok AS BIGINT)) AS r
  FROM t GROUP BY capture_id
)
SELECT c.capture_id, c.kind, coalesce(g.m, 0) AS metric_rows, coalesce(g.p, 0) AS pass_rows,
       coalesce(g.d, 0) AS dx_rows, coalesce(g.s, 0) AS spot_rows, coalesce(g.r, 0) AS rejected_rows
FROM captures c LEFT JOIN g ON c.capture_id = g.capture_id
