-- Names in exactly one of the catalog and the polled satellites.
WITH c AS (
  SELECT string_split(body, chr(10)) AS parts, body FROM captures
  WHERE kind = 'catalog' AND body IS NOT NULL
), catalog AS (
  SELECT DISTINCT replace(replace(parts[i], chr(13), ''), chr(10), '') AS sat_name
  FROM (SELECT parts, body, unnest(generate_series(1, len(parts))) AS i FROM c)
  WHERE NOT (body LIKE '%' || chr(10) AND i = len(parts))
), cat AS (
  SELECT sat_name FROM catalog
  WHERE sat_name <> '' AND NOT regexp_matches(sat_name, '^[12]')
    AND sat_name NOT IN (SELECT trim(sat_name, ' ') FROM sat_exclusions WHERE sat_name IS NOT NULL)
), polled AS (
  SELECT DISTINCT trim(subject, ' ') AS sat_name FROM captures
  WHERE kind = 'satellite' AND subject IS NOT NULL
)
SELECT sat_name, 'never_polled' AS status FROM cat WHERE sat_name NOT IN (SELECT sat_name FROM polled)
UNION ALL
SELECT sat_name, 'not_in_catalog' FROM polled WHERE sat_name NOT IN (SELECT sat_name FROM cat)
