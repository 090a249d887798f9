-- Timeline of every pass snapshot: durations, weekday numbers and previous weekday.
WITH p AS (
  SELECT *,
         CASE p_day WHEN 'Sun' THEN 0 WHEN 'Mon' THEN 1 WHEN 'Tue' THEN 2 WHEN 'Wed' THEN 3
                    WHEN 'Thu' THEN 4 WHEN 'Fri' THEN 5 WHEN 'Sat' THEN 6 ELSE -1 END AS dow_p_day,
         strftime(at_time, '%Y-%m-%d %I:%M') AS snap,
         trim(coalesce(split_part(p_rise_time, 'h', 1), ''), ' ') AS rh,
         trim(coalesce(split_part(p_rise_time, 'h', 2), ''), ' ') AS rm,
         trim(coalesce(split_part(p_set_time, 'h', 1), ''), ' ') AS sh,
         trim(coalesce(split_part(p_set_time, 'h', 2), ''), ' ') AS sm
  FROM satellite_pass_predictions
)
SELECT coalesce(lag(dow_p_day) OVER (PARTITION BY p_sat_name, snap
                                     ORDER BY at_time, seq, p_day NULLS FIRST, client_addr NULLS FIRST,
                                              server_addr NULLS FIRST, p_rise_time NULLS FIRST, p_rise_az NULLS FIRST,
                                              p_set_time NULLS FIRST, p_set_az NULLS FIRST, p_up_duration NULLS FIRST), dow_p_day) AS lag_dow_p_day,
       to_hours(CASE WHEN rh = '' THEN 0 WHEN regexp_full_match(rh, '[0-9]+') THEN CAST(rh AS INTEGER) END)
         + to_minutes(CASE WHEN rm = '' THEN 0 WHEN regexp_full_match(rm, '[0-9]+') THEN CAST(rm AS INTEGER) END) AS c_rise_time,
       to_hours(CASE WHEN sh = '' THEN 0 WHEN regexp_full_match(sh, '[0-9]+') THEN CAST(sh AS INTEGER) END)
         + to_minutes(CASE WHEN sm = '' THEN 0 WHEN regexp_full_match(sm, '[0-9]+') THEN CAST(sm AS INTEGER) END) AS c_set_time,
       CAST(dayofweek(at_time) AS INTEGER) AS dow_at_time,
       dow_p_day, 0 AS dow_mod,
       client_addr, server_addr, at_time, seq, p_sat_name, p_day, p_rise_time, p_rise_az,
       p_set_time, p_set_az, p_up_duration
FROM p
ORDER BY at_time, seq
