-- On-the-air reports per UTC day and mode: reports, distinct calls, distinct bands by frequency.
WITH b AS (
  SELECT make_timestamp(epoch_us(at_time) - epoch_us(at_time) % 86400000000) AS time_bucket_1d,
         mode, call, CAST(CAST(khz AS DOUBLE) * 1000 AS BIGINT) AS hz
  FROM ontheair
), n AS (
  SELECT *, CASE WHEN hz IS NULL THEN NULL
    WHEN hz BETWEEN 1800000 AND 2000000 THEN '160m' WHEN hz BETWEEN 3500000 AND 4000000 THEN '80m'
    WHEN hz BETWEEN 5250000 AND 5450000 THEN '60m' WHEN hz BETWEEN 7000000 AND 7300000 THEN '40m'
    WHEN hz BETWEEN 10100000 AND 10150000 THEN '30m' WHEN hz BETWEEN 14000000 AND 14350000 THEN '20m'
    WHEN hz BETWEEN 18068000 AND 18168000 THEN '17m' WHEN hz BETWEEN 21000000 AND 21450000 THEN '15m'
    WHEN hz BETWEEN 24890000 AND 24990000 THEN '12m' WHEN hz BETWEEN 28000000 AND 29700000 THEN '10m'
    WHEN hz BETWEEN 50000000 AND 54000000 THEN '6m' WHEN hz BETWEEN 70000000 AND 70500000 THEN '4m'
    WHEN hz BETWEEN 144000000 AND 148000000 THEN '2m' WHEN hz BETWEEN 222000000 AND 225000000 THEN '1.25m'
    WHEN hz BETWEEN 420000000 AND 450000000 THEN '70cm' WHEN hz BETWEEN 902000000 AND 928000000 THEN '33cm'
    WHEN hz BETWEEN 1240000000 AND 1300000000 THEN '23cm' WHEN hz BETWEEN 2300000000 AND 2450000000 THEN '13cm'
    WHEN hz BETWEEN 3300000000 AND 3500000000 THEN '9cm' WHEN hz BETWEEN 5650000000 AND 5925000000 THEN '6cm'
    WHEN hz BETWEEN 10000000000 AND 10500000000 THEN '3cm' ELSE 'other' END AS band
  FROM b
)
SELECT time_bucket_1d, mode, count(*) AS reports, count(DISTINCT call) AS calls,
       count(DISTINCT band) AS bands
FROM n GROUP BY time_bucket_1d, mode
