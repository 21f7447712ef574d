-- uses: live_fields
SELECT destination_address, window_start, count(*) AS records,
    sum(packets)::BIGINT AS total_packets, sum(bytes)::BIGINT AS total_bytes
FROM (
    SELECT *,
        time_bucket(INTERVAL 30 SECONDS, end_time) - to_seconds(unnest([0, 30])) AS window_start
    FROM live_fields
    WHERE is_decoded AND epoch_us(received_at) - epoch_us(end_time) <= 300000000
)
GROUP BY ALL
