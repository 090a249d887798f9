-- Each spot with the transmitting station's latest report of the 24 hours before it.
WITH reports AS (
  SELECT call, epoch_us(at_time) AS report_us, max(ext) AS ext
  FROM ontheair WHERE call IS NOT NULL GROUP BY ALL
), heard AS (
  SELECT at_time, seq, txcall, rxcall, hz, epoch_us(at_time) - coalesce(age_s, 0)::BIGINT * 1000000 AS heard_us
  FROM livespots
)
SELECT at_time, seq, txcall, rxcall, hz, make_timestamp(heard_us) AS heard_at,
       CASE WHEN heard_us - report_us <= 86400000000 THEN make_timestamp(report_us) END AS report_at,
       CASE WHEN heard_us - report_us <= 86400000000 THEN ext END AS ext
FROM heard ASOF LEFT JOIN reports ON txcall = call AND heard_us >= report_us
