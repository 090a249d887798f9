-- City readings with city, name and value trimmed of spaces only.
SELECT client_addr, server_addr, at_time, seq, trim(d_city, ' ') AS d_city,
       trim(d_name, ' ') AS d_name, trim(d_value, ' ') AS d_value
FROM dx_metrics
