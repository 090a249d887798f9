-- Weekday number of each pass row and of the previous row in its 12-hour-minute snapshot.
WITH p AS (
  SELECT at_time, seq, p_sat_name, p_day, client_addr, server_addr, p_rise_time, p_rise_az,
         p_set_time, p_set_az, p_up_duration,
         CASE p_day WHEN 'Sun' THEN 0 WHEN 'Mon' THEN 1 WHEN 'Tue' THEN 2 WHEN 'Wed' THEN 3
                    WHEN 'Thu' THEN 4 WHEN 'Fri' THEN 5 WHEN 'Sat' THEN 6 ELSE -1 END AS dow_p_day,
         strftime(at_time, '%Y-%m-%d %I:%M') AS snap
  FROM satellite_pass_predictions
)
SELECT at_time, seq, p_sat_name, p_day, dow_p_day,
       coalesce(lag(dow_p_day) OVER (PARTITION BY p_sat_name, snap
                                     ORDER BY at_time, seq, p_day NULLS FIRST, client_addr NULLS FIRST,
                                              server_addr NULLS FIRST, p_rise_time NULLS FIRST, p_rise_az NULLS FIRST,
                                              p_set_time NULLS FIRST, p_set_az NULLS FIRST, p_up_duration NULLS FIRST), dow_p_day) AS lag_dow_p_day
FROM p
