-- All DX_WxTemp readings.
SELECT client_addr, server_addr, at_time, seq, d_city, d_name, d_value
FROM dx_metrics WHERE d_name = 'DX_WxTemp'
