-- Readings from seven calendar months before the newest reading onward.
SELECT client_addr, server_addr, at_time, seq, d_city, d_name, d_value
FROM dx_metrics
WHERE at_time >= (SELECT max(at_time) FROM dx_metrics) - INTERVAL 7 MONTH
