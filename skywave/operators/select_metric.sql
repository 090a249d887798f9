-- All rows of the metric 'Alt'.
SELECT client_addr, server_addr, at_time, seq, m_sat_name, m_name, m_value
FROM satellite_metrics WHERE m_name = 'Alt'
