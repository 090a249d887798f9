-- Rows stored per UTC date.
SELECT CAST(make_timestamp(epoch_us(at_time) - epoch_us(at_time) % 86400000000) AS DATE) AS at_date,
       count(*) AS n
FROM satellite_metrics GROUP BY 1
