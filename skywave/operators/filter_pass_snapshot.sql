-- Pass rows of the snapshot (satellite, 12-hour minute) of the earliest named pass row.
WITH first_row AS (
  SELECT p_sat_name, strftime(at_time, '%Y-%m-%d %I:%M') AS snap
  FROM satellite_pass_predictions WHERE p_sat_name IS NOT NULL
  ORDER BY at_time, seq, p_sat_name LIMIT 1
)
SELECT client_addr, server_addr, at_time, seq, p.p_sat_name, p_day, p_rise_time, p_rise_az,
       p_set_time, p_set_az, p_up_duration
FROM satellite_pass_predictions p, first_row f
WHERE p.p_sat_name = f.p_sat_name AND strftime(p.at_time, '%Y-%m-%d %I:%M') = f.snap
ORDER BY at_time, seq
