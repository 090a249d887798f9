-- Pass rows with the seven text fields trimmed of spaces only.
SELECT client_addr, server_addr, at_time, seq, trim(p_sat_name, ' ') AS p_sat_name,
       trim(p_day, ' ') AS p_day, trim(p_rise_time, ' ') AS p_rise_time,
       trim(p_rise_az, ' ') AS p_rise_az, trim(p_set_time, ' ') AS p_set_time,
       trim(p_set_az, ' ') AS p_set_az, trim(p_up_duration, ' ') AS p_up_duration
FROM satellite_pass_predictions
