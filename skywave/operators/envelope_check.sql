-- Rows and rows lacking an envelope column, per time series.
SELECT 'satellite_metrics' AS table_name, count(*) AS n,
       count(*) FILTER (WHERE client_addr IS NULL OR server_addr IS NULL OR at_time IS NULL) AS bad
FROM satellite_metrics
UNION ALL SELECT 'satellite_pass_predictions', count(*),
       count(*) FILTER (WHERE client_addr IS NULL OR server_addr IS NULL OR at_time IS NULL)
FROM satellite_pass_predictions
UNION ALL SELECT 'dx_metrics', count(*),
       count(*) FILTER (WHERE client_addr IS NULL OR server_addr IS NULL OR at_time IS NULL)
FROM dx_metrics
UNION ALL SELECT 'livespots', count(*),
       count(*) FILTER (WHERE client_addr IS NULL OR server_addr IS NULL OR at_time IS NULL)
FROM livespots
UNION ALL SELECT 'ontheair', count(*),
       count(*) FILTER (WHERE client_addr IS NULL OR server_addr IS NULL OR at_time IS NULL)
FROM ontheair
