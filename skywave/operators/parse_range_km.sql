-- Each Range row with its numeric distance or NULL, and a validity flag.
SELECT at_time, seq, m_sat_name, m_value,
       CASE WHEN regexp_full_match(replace(m_value, ' km', ''), '[0-9.]+')
            THEN TRY_CAST(replace(m_value, ' km', '') AS DECIMAL(18,6)) END AS range_km,
       (CASE WHEN regexp_full_match(replace(m_value, ' km', ''), '[0-9.]+')
            THEN TRY_CAST(replace(m_value, ' km', '') AS DECIMAL(18,6)) END) IS NOT NULL AS valid
FROM satellite_metrics
WHERE m_name = 'Range'
