-- Both raw city tables, labelled by source, byte for byte.
SELECT 'world' AS source, city, lat_1, lat_2, lon_1, lon_2, "time" FROM world_city_raw
UNION ALL
SELECT 'na' AS source, city, lat_1, lat_2, lon_1, lon_2, "time" FROM na_city_raw
