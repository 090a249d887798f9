-- Every line of every non-null reply body with its 0-based position.
WITH c AS (
  SELECT *, string_split(body, chr(10)) AS parts FROM captures WHERE body IS NOT NULL
), l AS (
  SELECT *, unnest(generate_series(1, len(parts))) AS i FROM c
)
SELECT capture_id, i - 1 AS seq, kind, subject, at_time, client_addr, server_addr,
       regexp_replace(parts[i], '\r$', '') AS line
FROM l
WHERE NOT (body LIKE '%' || chr(10) AND i = len(parts))
