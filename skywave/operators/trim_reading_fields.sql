-- Satellite metric rows with their text fields trimmed of spaces only.
SELECT client_addr, server_addr, at_time, seq, trim(m_sat_name, ' ') AS m_sat_name,
       trim(m_name, ' ') AS m_name, trim(m_value, ' ') AS m_value
FROM satellite_metrics
