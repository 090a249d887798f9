-- World cities: '-' before degrees for S latitude and W longitude.
SELECT city,
       CASE WHEN coalesce(contains(lat_2, 'S'), false) THEN '-' ELSE '' END || lat_1 AS lat,
       CASE WHEN coalesce(contains(lon_2, 'W'), false) THEN '-' ELSE '' END || lon_1 AS lon
FROM world_city_raw
