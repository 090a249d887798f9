-- City reading rows: first '%' removed, blank runs squeezed, split at the first space.
WITH c AS (
  SELECT *, string_split(body, chr(10)) AS parts FROM captures
  WHERE kind = 'dx' AND body IS NOT NULL
), l AS (
  SELECT capture_id, subject, client_addr, server_addr, at_time, i - 1 AS seq,
         regexp_replace(parts[i], '\r$', '') AS line
  FROM (SELECT *, unnest(generate_series(1, len(parts))) AS i FROM c)
  WHERE NOT (body LIKE '%' || chr(10) AND i = len(parts))
)
, k AS (
  SELECT *, trim(regexp_replace(regexp_replace(line, '^([^%]*)%', '\1'), '[ \t]+', ' ', 'g'), ' ') AS clean
  FROM l
  WHERE regexp_matches(line, '^(DX_prefix|DX_path_SP|DX_path_LP|DX_time|DX_tz|DX_lat|DX_lng|DX_grid|DX_MoonAz|DX_MoonEl|DX_MoonRise|DX_MoonSet|DX_MoonVel|DX_SunAz|DX_SunEl|DX_SunRise|DX_SunSet|DX_WxTemp|DX_WxPressure|DX_WxHumidity|DX_WxWindSpd|DX_WxWindDir|DX_WxClouds|DX_WxCondx|DX_WxFrom)')
)
SELECT client_addr, server_addr, at_time, seq, trim(subject, ' ') AS d_city,
       split_part(clean, ' ', 1) AS d_name,
       CASE WHEN strpos(clean, ' ') = 0 THEN clean ELSE substr(clean, strpos(clean, ' ') + 1) END AS d_value,
       CAST(make_timestamp(epoch_us(at_time) - epoch_us(at_time) % 86400000000) AS DATE) AS at_date
FROM k
