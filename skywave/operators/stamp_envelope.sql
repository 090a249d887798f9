-- On-the-air rows with missing envelope values filled by defaults (load time: newest row).
SELECT coalesce(client_addr, '0.0.0.0') AS client_addr, coalesce(server_addr, '0.0.0.0') AS server_addr,
       coalesce(at_time, (SELECT max(at_time) FROM ontheair)) AS at_time, seq, khz, call, utc, mode,
       grid, lat, lng, dedist, debearing, ext
FROM ontheair
