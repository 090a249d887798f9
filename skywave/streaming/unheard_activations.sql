-- On-the-air reports whose station nobody heard within half an hour.
SELECT client_addr, at_time, seq, call, khz, mode, ext
FROM ontheair o
WHERE at_time + INTERVAL 30 MINUTE <= (SELECT max(at_time) FROM livespots)
  AND NOT EXISTS (
    SELECT 1 FROM livespots s WHERE s.txcall = o.call
      AND s.at_time - to_seconds(coalesce(s.age_s, 0)) BETWEEN o.at_time AND o.at_time + INTERVAL 30 MINUTE)
