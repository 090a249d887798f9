-- Buckets touched by Range and DX_WxTemp rows, classified against the refresh window
-- that ends one day and starts seven days before the newest metric row.
WITH now AS (SELECT epoch_us(max(at_time)) AS t FROM satellite_metrics),
h AS (
  SELECT epoch_us(at_time) - epoch_us(at_time) % 3600000000 AS b, count(*) AS n
  FROM satellite_metrics WHERE m_name = 'Range' GROUP BY 1
), d AS (
  SELECT epoch_us(at_time) - epoch_us(at_time) % 86400000000 AS b, count(*) AS n
  FROM dx_metrics WHERE d_name = 'DX_WxTemp' GROUP BY 1
), e AS (
  SELECT w, (t - 86400000000) - (t - 86400000000) % w AS we,
         ((t - 7 * 86400000000) - (t - 7 * 86400000000) % w)
           + CASE WHEN (t - 7 * 86400000000) % w = 0 THEN 0 ELSE w END AS ws
  FROM now, (VALUES (3600000000), (86400000000)) v(w)
)
SELECT 'hourly' AS rollup, make_timestamp(b) AS bucket_start,
       CASE WHEN b < ws THEN 'expired' WHEN b >= we THEN 'pending' ELSE 'due' END AS status, n
FROM h, e WHERE e.w = 3600000000
UNION ALL
SELECT 'daily', make_timestamp(b),
       CASE WHEN b < ws THEN 'expired' WHEN b >= we THEN 'pending' ELSE 'due' END, n
FROM d, e WHERE e.w = 86400000000
