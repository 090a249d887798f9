-- The exported city list read back: each field squeezed, trimmed, empty as NULL.
WITH u AS (
  SELECT city, lat_1 AS lat, '-' || lon_1 AS lon FROM na_city_raw
  UNION ALL
  SELECT city,
         CASE WHEN coalesce(contains(lat_2, 'S'), false) THEN '-' ELSE '' END || lat_1,
         CASE WHEN coalesce(contains(lon_2, 'W'), false) THEN '-' ELSE '' END || lon_1
  FROM world_city_raw
)
SELECT nullif(trim(regexp_replace(city, '[ \t]+', ' ', 'g'), ' '), '') AS city,
       nullif(trim(regexp_replace(lat, '[ \t]+', ' ', 'g'), ' '), '') AS lat,
       nullif(trim(regexp_replace(lon, '[ \t]+', ' ', 'g'), ' '), '') AS lon
FROM u
