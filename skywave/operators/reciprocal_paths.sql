-- Pairs of stations that heard each other in one UTC hour and megahertz.
WITH spots AS (
  SELECT epoch_us(at_time) // 3600000000 AS hour, hz // 1000000 AS mhz, txcall, rxcall, snr
  FROM livespots WHERE hz IS NOT NULL
), heard AS (
  SELECT hour, mhz, rxcall AS hearer, txcall AS sender, count(*) AS n, max(snr) AS best
  FROM spots GROUP BY ALL
)
SELECT make_timestamp(a.hour * 3600000000) AS time_bucket_1h, a.mhz, a.hearer AS station_a, b.hearer AS station_b,
       a.n AS a_heard_b, b.n AS b_heard_a, a.best AS a_best_snr, b.best AS b_best_snr
FROM heard a JOIN heard b
  ON a.hour = b.hour AND a.mhz = b.mhz AND a.hearer = b.sender AND a.sender = b.hearer AND a.hearer < b.hearer
