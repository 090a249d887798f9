-- Fewest links from the station with the most spots, step by step.
WITH RECURSIVE links AS (
  SELECT DISTINCT a, b FROM (
    SELECT txcall AS a, rxcall AS b FROM livespots UNION ALL SELECT rxcall, txcall FROM livespots)
  WHERE a IS NOT NULL AND b IS NOT NULL
), first AS (
  SELECT txcall AS station FROM livespots WHERE txcall IS NOT NULL GROUP BY txcall ORDER BY count(*) DESC, txcall LIMIT 1
), walk USING KEY (station) AS (
  SELECT station, 0 AS hops FROM first
  UNION
  SELECT links.b, min(walk.hops + 1) FROM walk JOIN links ON links.a = walk.station
  WHERE NOT EXISTS (FROM recurring.walk AS known WHERE known.station = links.b)
  GROUP BY links.b
)
SELECT station, hops::BIGINT AS hops FROM walk
