-- uses: live_fields
SELECT date_trunc('minute', received_at) AS minute_start, count(*) AS received,
    count(*) FILTER (is_decoded) AS decoded, count(*) FILTER (NOT is_decoded) AS rejected,
    count(*) FILTER (delay > 300) AS late, max(delay) AS max_delay_seconds
FROM (
    SELECT *, if(is_decoded, (epoch_us(received_at) - epoch_us(end_time)) / 1e6, NULL) AS delay
    FROM live_fields
)
GROUP BY ALL
