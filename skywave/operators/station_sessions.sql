-- Runs of each station's spots with at most half an hour between successive ones.
WITH h AS (
  SELECT txcall, rxcall, hz // 1000000 AS mhz, epoch_us(at_time) - coalesce(age_s, 0)::BIGINT * 1000000 AS t
  FROM livespots WHERE txcall IS NOT NULL
), s AS (
  SELECT *, coalesce(t - lag(t) OVER (PARTITION BY txcall ORDER BY t) > 1800000000, true)::INT AS starts FROM h
), n AS (
  SELECT *, sum(starts) OVER (PARTITION BY txcall ORDER BY t RANGE UNBOUNDED PRECEDING) AS session FROM s
)
SELECT txcall AS station, make_timestamp(min(t)) AS started_at, make_timestamp(max(t)) AS ended_at, count(*) AS spots,
       count(DISTINCT rxcall) AS receivers, count(DISTINCT mhz) AS frequencies
FROM n GROUP BY txcall, session
