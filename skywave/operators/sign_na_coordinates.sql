-- North American cities: latitude as is, longitude always west.
SELECT city, lat_1 AS lat, '-' || lon_1 AS lon FROM na_city_raw
