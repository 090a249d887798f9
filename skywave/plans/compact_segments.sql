-- The compacted spot table holds exactly the input rows, with their date.
SELECT client_addr, server_addr, at_time, seq, age_s, txcall, txgrid, rxcall, rxgrid, s_mode,
       lat, lng, hz, snr,
       CAST(make_timestamp(epoch_us(at_time) - epoch_us(at_time) % 86400000000) AS DATE) AS at_date
FROM livespots
