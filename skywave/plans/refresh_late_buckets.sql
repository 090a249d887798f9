-- Both rollups filled without the last collector, then corrected where its readings fall.
WITH late AS (
  SELECT max(client_addr) AS addr, max(day) + 1 AS today
  FROM (SELECT client_addr, epoch_us(at_time) // 86400000000 AS day FROM satellite_metrics
        UNION ALL SELECT client_addr, epoch_us(at_time) // 86400000000 FROM dx_metrics)
), readings AS (
  SELECT 'hourly' AS rollup, epoch_us(at_time) // 3600000000 * 3600000000 AS b, m_sat_name AS name, client_addr,
         CASE WHEN regexp_full_match(replace(m_value, ' km', ''), '[0-9.]+')
              THEN TRY_CAST(replace(m_value, ' km', '') AS DECIMAL(18,6)) END AS v
  FROM satellite_metrics WHERE m_name = 'Range'
  UNION ALL
  SELECT 'daily', epoch_us(at_time) // 86400000000 * 86400000000, d_city, client_addr,
         CASE WHEN d_value LIKE '% F' AND abs(round(TRY_CAST(replace(d_value, ' F', '') AS DECIMAL(38,18)), 1)) <= 999.9
                   AND at_time >= make_timestamp((SELECT today FROM late) * 86400000000) - INTERVAL 7 MONTH
              THEN round(TRY_CAST(replace(d_value, ' F', '') AS DECIMAL(38,18)), 1) END
  FROM dx_metrics WHERE d_name = 'DX_WxTemp'
), marked AS (
  SELECT rollup, b, name, v, client_addr = addr AS is_late,
         b >= (today - 7) * 86400000000 AND bool_or(client_addr = addr) OVER (PARTITION BY rollup, b) AS refreshed
  FROM readings, late WHERE b < (today - 1) * 86400000000
)
SELECT rollup, make_timestamp(b) AS bucket_start, name, CAST(min(v) AS DECIMAL(18,6)) AS lowest, refreshed
FROM marked WHERE v IS NOT NULL AND (refreshed OR NOT is_late)
GROUP BY rollup, b, name, refreshed
