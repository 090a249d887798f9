-- A freshly reset metric table: its columns and no rows.
SELECT client_addr, server_addr, at_time, seq, m_sat_name, m_name, m_value
FROM satellite_metrics WHERE false
