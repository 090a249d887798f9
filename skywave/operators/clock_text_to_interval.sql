-- Rise and set clock texts ('10h13') as durations; empty parts 0, non-numeric parts NULL.
WITH p AS (
  SELECT at_time, seq, p_sat_name, p_rise_time, p_set_time,
         trim(coalesce(split_part(p_rise_time, 'h', 1), ''), ' ') AS rh,
         trim(coalesce(split_part(p_rise_time, 'h', 2), ''), ' ') AS rm,
         trim(coalesce(split_part(p_set_time, 'h', 1), ''), ' ') AS sh,
         trim(coalesce(split_part(p_set_time, 'h', 2), ''), ' ') AS sm
  FROM satellite_pass_predictions
), n AS (
  SELECT *,
    CASE WHEN rh = '' THEN 0 WHEN regexp_full_match(rh, '[0-9]+') THEN CAST(rh AS INTEGER) END AS rhn,
    CASE WHEN rm = '' THEN 0 WHEN regexp_full_match(rm, '[0-9]+') THEN CAST(rm AS INTEGER) END AS rmn,
    CASE WHEN sh = '' THEN 0 WHEN regexp_full_match(sh, '[0-9]+') THEN CAST(sh AS INTEGER) END AS shn,
    CASE WHEN sm = '' THEN 0 WHEN regexp_full_match(sm, '[0-9]+') THEN CAST(sm AS INTEGER) END AS smn
  FROM p
)
SELECT at_time, seq, p_sat_name, p_rise_time, p_set_time,
       to_hours(rhn) + to_minutes(rmn) AS c_rise_time,
       to_hours(shn) + to_minutes(smn) AS c_set_time
FROM n
