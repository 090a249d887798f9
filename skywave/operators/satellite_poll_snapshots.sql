-- Each satellite poll's metrics side by side; a poll starts after 60 quiet seconds.
WITH marked AS (
  SELECT *, coalesce(epoch_us(at_time) - epoch_us(lag(at_time) OVER w) >= 60000000, true) AS starts,
         {'at': at_time, 'seq': seq, 'v': m_value} AS reading
  FROM satellite_metrics
  WINDOW w AS (PARTITION BY client_addr, server_addr, m_sat_name ORDER BY at_time)
), numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY client_addr, server_addr, m_sat_name
                                   ORDER BY at_time, starts DESC ROWS UNBOUNDED PRECEDING) AS poll
  FROM marked
), polls AS (
  SELECT client_addr, server_addr, m_sat_name AS sat_name, min(at_time) AS poll_at, count(*) AS n,
         max(reading) FILTER (m_name = 'Alt' AND m_value IS NOT NULL) AS alt,
         max(reading) FILTER (m_name = 'Az' AND m_value IS NOT NULL) AS az,
         max(reading) FILTER (m_name = 'Range' AND m_value IS NOT NULL) AS distance,
         max(reading) FILTER (m_name = 'Rate' AND m_value IS NOT NULL) AS rate,
         max(reading) FILTER (m_name = '144MHzDoppler' AND m_value IS NOT NULL) AS d144,
         max(reading) FILTER (m_name = '440MHzDoppler' AND m_value IS NOT NULL) AS d440,
         max(reading) FILTER (m_name = '1.3GHzDoppler' AND m_value IS NOT NULL) AS d1300,
         max(reading) FILTER (m_name = '10GHzDoppler' AND m_value IS NOT NULL) AS d10000,
         max(reading) FILTER (m_name = 'NextRiseIn' AND m_value IS NOT NULL) AS rise_in,
         max(reading) FILTER (m_name = 'NextSetIn' AND m_value IS NOT NULL) AS set_in
  FROM numbered GROUP BY client_addr, server_addr, m_sat_name, poll
)
SELECT client_addr, server_addr, sat_name, poll_at, n, alt.v AS alt, az.v AS az, distance.v AS "range",
       CASE WHEN regexp_full_match(replace(distance.v, ' km', ''), '[0-9.]+')
            THEN TRY_CAST(replace(distance.v, ' km', '') AS DECIMAL(18,6)) END AS range_km,
       rate.v AS rate, d144.v AS doppler_144mhz, d440.v AS doppler_440mhz, d1300.v AS doppler_1_3ghz,
       d10000.v AS doppler_10ghz, rise_in.v AS next_rise_in, set_in.v AS next_set_in
FROM polls
