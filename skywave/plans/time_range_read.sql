-- City readings from 30 days to 1 day before the newest one, with their date.
SELECT client_addr, server_addr, at_time, seq, d_city, d_name, d_value,
       CAST(make_timestamp(epoch_us(at_time) - epoch_us(at_time) % 86400000000) AS DATE) AS at_date
FROM dx_metrics
WHERE at_time >= (SELECT max(at_time) FROM dx_metrics) - INTERVAL 30 DAY
  AND at_time < (SELECT max(at_time) FROM dx_metrics) - INTERVAL 1 DAY
