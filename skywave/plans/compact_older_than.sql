-- Per series and date: rows, and whether the date ended a week before the newest row of all series.
WITH s AS (
  SELECT 'satellite_metrics' AS table_name, at_time FROM satellite_metrics
  UNION ALL SELECT 'satellite_pass_predictions', at_time FROM satellite_pass_predictions
  UNION ALL SELECT 'dx_metrics', at_time FROM dx_metrics
  UNION ALL SELECT 'livespots', at_time FROM livespots
  UNION ALL SELECT 'ontheair', at_time FROM ontheair
), d AS (
  SELECT table_name, epoch_us(at_time) - epoch_us(at_time) % 86400000000 AS day, count(*) AS n
  FROM s GROUP BY ALL
)
SELECT table_name, CAST(make_timestamp(day) AS DATE) AS at_date,
       day + 86400000000 <= (SELECT epoch_us(max(at_time)) FROM s) - 7 * 86400000000 AS compacted, n
FROM d
