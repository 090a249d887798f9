-- Good spot report lines typed into ten fields.
WITH c AS (
  SELECT *, string_split(body, chr(10)) AS parts FROM captures
  WHERE kind = 'livespots' AND body IS NOT NULL
), l AS (
  SELECT capture_id, subject, client_addr, server_addr, at_time, i - 1 AS seq,
         regexp_replace(parts[i], '\r$', '') AS line
  FROM (SELECT *, unnest(generate_series(1, len(parts))) AS i FROM c)
  WHERE NOT (body LIKE '%' || chr(10) AND i = len(parts))
)
, f AS (
  SELECT *, regexp_split_to_array(regexp_replace(line, '^ +', ''), ' +') AS a FROM l WHERE seq > 0
), t AS (
  SELECT *, len(a) = 10
        AND regexp_full_match(a[1], '[+-]?[0-9]+') AND TRY_CAST(a[1] AS INTEGER) IS NOT NULL
        AND regexp_full_match(a[10], '[+-]?[0-9]+') AND TRY_CAST(a[10] AS INTEGER) IS NOT NULL
        AND regexp_full_match(a[9], '[+-]?[0-9]+') AND TRY_CAST(a[9] AS BIGINT) IS NOT NULL
        AND regexp_full_match(a[7], '[+-]?([0-9]{1,12}(\.[0-9]{0,6})?|\.[0-9]{1,6})')
        AND regexp_full_match(a[8], '[+-]?([0-9]{1,12}(\.[0-9]{0,6})?|\.[0-9]{1,6})') AS ok
  FROM f
)
SELECT client_addr, server_addr, at_time, seq, CAST(a[1] AS INTEGER) AS age_s, a[2] AS txcall,
       a[3] AS txgrid, a[4] AS rxcall, a[5] AS rxgrid, a[6] AS s_mode,
       CAST(a[7] AS DECIMAL(18,6)) AS lat, CAST(a[8] AS DECIMAL(18,6)) AS lng,
       CAST(a[9] AS BIGINT) AS hz, CAST(a[10] AS INTEGER) AS snr,
       CAST(make_timestamp(epoch_us(at_time) - epoch_us(at_time) % 86400000000) AS DATE) AS at_date
FROM t WHERE ok
