-- First and last value of each city key per UTC day by (at_time, seq).
SELECT make_timestamp(epoch_us(at_time) - epoch_us(at_time) % 86400000000) AS day_start,
       d_city, d_name, count(*) AS n,
       arg_min(d_value, (epoch_us(at_time), seq)) AS first_value,
       arg_max(d_value, (epoch_us(at_time), seq)) AS last_value
FROM dx_metrics WHERE d_value IS NOT NULL
GROUP BY ALL
