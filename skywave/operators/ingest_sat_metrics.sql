-- Metric rows from satellite reply lines, with the UTC partition date.
WITH c AS (
  SELECT *, string_split(body, chr(10)) AS parts FROM captures
  WHERE kind = 'satellite' AND body IS NOT NULL
), l AS (
  SELECT capture_id, subject, client_addr, server_addr, at_time, i - 1 AS seq,
         regexp_replace(parts[i], '\r$', '') AS line
  FROM (SELECT *, unnest(generate_series(1, len(parts))) AS i FROM c)
  WHERE NOT (body LIKE '%' || chr(10) AND i = len(parts))
)
SELECT client_addr, server_addr, at_time, seq, trim(subject, ' ') AS m_sat_name,
       trim(split_part(line, ' ', 1), ' ') AS m_name,
       trim(CASE WHEN strpos(line, ' ') = 0 THEN line ELSE substr(line, strpos(line, ' ') + 1) END, ' ') AS m_value,
       CAST(make_timestamp(epoch_us(at_time) - epoch_us(at_time) % 86400000000) AS DATE) AS at_date
FROM l
WHERE NOT regexp_matches(line, '^(Sun|Mon|Tue|Wed|Thu|Fri|Sat)')
  AND regexp_matches(line, '^(Alt|Az|Range|Rate|144MHzDoppler|440MHzDoppler|1.3GHzDoppler|10GHzDoppler|NextRiseIn|NextSetIn)')
