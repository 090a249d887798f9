-- Metric rows whose satellite is not in the trimmed exclusion list.
SELECT m.client_addr, m.server_addr, m.at_time, m.seq, m.m_sat_name, m.m_name, m.m_value
FROM satellite_metrics m
WHERE m.m_sat_name IS NULL OR m.m_sat_name NOT IN (
  SELECT trim(sat_name, ' ') FROM sat_exclusions WHERE sat_name IS NOT NULL)
