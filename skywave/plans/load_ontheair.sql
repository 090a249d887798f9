-- On-the-air rows with a full envelope, with their date.
SELECT client_addr, server_addr, at_time, seq, khz, call, utc, mode, grid, lat, lng, dedist,
       debearing, ext,
       CAST(make_timestamp(epoch_us(at_time) - epoch_us(at_time) % 86400000000) AS DATE) AS at_date
FROM ontheair
WHERE client_addr IS NOT NULL AND server_addr IS NOT NULL AND at_time IS NOT NULL
