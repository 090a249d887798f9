-- Distinct names from catalog replies: element lines, empty lines and exclusions dropped.
WITH c AS (
  SELECT string_split(body, chr(10)) AS parts, body FROM captures
  WHERE kind = 'catalog' AND body IS NOT NULL
), l AS (
  SELECT replace(replace(parts[i], chr(13), ''), chr(10), '') AS sat_name
  FROM (SELECT parts, body, unnest(generate_series(1, len(parts))) AS i FROM c)
  WHERE NOT (body LIKE '%' || chr(10) AND i = len(parts))
)
SELECT DISTINCT sat_name FROM l
WHERE sat_name <> '' AND NOT regexp_matches(sat_name, '^[12]')
  AND sat_name NOT IN (SELECT trim(sat_name, ' ') FROM sat_exclusions WHERE sat_name IS NOT NULL)
