-- All cities with signed coordinate text; the order is random, the multiset fixed.
SELECT city, lat_1 AS lat, '-' || lon_1 AS lon FROM na_city_raw
UNION ALL
SELECT city,
       CASE WHEN coalesce(contains(lat_2, 'S'), false) THEN '-' ELSE '' END || lat_1,
       CASE WHEN coalesce(contains(lon_2, 'W'), false) THEN '-' ELSE '' END || lon_1
FROM world_city_raw
