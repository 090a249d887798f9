-- Distinct pass weekday texts with their number (Sunday 0, unknown -1) and row count.
SELECT p_day,
       CASE p_day WHEN 'Sun' THEN 0 WHEN 'Mon' THEN 1 WHEN 'Tue' THEN 2 WHEN 'Wed' THEN 3
                  WHEN 'Thu' THEN 4 WHEN 'Fri' THEN 5 WHEN 'Sat' THEN 6 ELSE -1 END AS dow,
       count(*) AS n
FROM satellite_pass_predictions GROUP BY p_day
