-- Pass rows cut from weekday-led satellite reply lines at fixed offsets.
WITH c AS (
  SELECT *, string_split(body, chr(10)) AS parts FROM captures
  WHERE kind = 'satellite' AND body IS NOT NULL
), l AS (
  SELECT capture_id, subject, client_addr, server_addr, at_time, i - 1 AS seq,
         regexp_replace(parts[i], '\r$', '') AS line
  FROM (SELECT *, unnest(generate_series(1, len(parts))) AS i FROM c)
  WHERE NOT (body LIKE '%' || chr(10) AND i = len(parts))
)
SELECT client_addr, server_addr, at_time, seq, trim(subject, ' ') AS p_sat_name,
       trim(substr(line, 1, 3), ' ') AS p_day, trim(substr(line, 6, 5), ' ') AS p_rise_time,
       trim(substr(line, 13, 3), ' ') AS p_rise_az, trim(substr(line, 18, 5), ' ') AS p_set_time,
       trim(substr(line, 25, 3), ' ') AS p_set_az, trim(substr(line, 30, 5), ' ') AS p_up_duration,
       CAST(make_timestamp(epoch_us(at_time) - epoch_us(at_time) % 86400000000) AS DATE) AS at_date
FROM l
WHERE regexp_matches(line, '^(Sun|Mon|Tue|Wed|Thu|Fri|Sat)')
