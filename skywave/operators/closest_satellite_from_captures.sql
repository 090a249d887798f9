-- Closest satellite per hour, straight from satellite replies.
WITH c AS (
  SELECT *, string_split(body, chr(10)) AS parts FROM captures
  WHERE kind = 'satellite' AND body IS NOT NULL
), l AS (
  SELECT capture_id, subject, client_addr, server_addr, at_time, i - 1 AS seq,
         regexp_replace(parts[i], '\r$', '') AS line
  FROM (SELECT *, unnest(generate_series(1, len(parts))) AS i FROM c)
  WHERE NOT (body LIKE '%' || chr(10) AND i = len(parts))
)
, m AS (
  SELECT at_time, trim(subject, ' ') AS sat_name,
         trim(CASE WHEN strpos(line, ' ') = 0 THEN line ELSE substr(line, strpos(line, ' ') + 1) END, ' ') AS v
  FROM l
  WHERE NOT regexp_matches(line, '^(Sun|Mon|Tue|Wed|Thu|Fri|Sat)')
    AND regexp_matches(line, '^(Alt|Az|Range|Rate|144MHzDoppler|440MHzDoppler|1.3GHzDoppler|10GHzDoppler|NextRiseIn|NextSetIn)')
    AND trim(split_part(line, ' ', 1), ' ') = 'Range'
), valid AS (
  SELECT make_timestamp(epoch_us(at_time) - epoch_us(at_time) % 3600000000) AS time_bucket_1h,
         sat_name, TRY_CAST(replace(v, ' km', '') AS DECIMAL(18,6)) AS range_km
  FROM m WHERE regexp_full_match(replace(v, ' km', ''), '[0-9.]+')
), per_sat AS (
  SELECT time_bucket_1h, sat_name, min(range_km) AS min_range
  FROM valid WHERE range_km IS NOT NULL GROUP BY ALL
)
SELECT time_bucket_1h, sat_name, min_range FROM per_sat
QUALIFY min_range = min(min_range) OVER (PARTITION BY time_bucket_1h)
ORDER BY time_bucket_1h DESC, sat_name
