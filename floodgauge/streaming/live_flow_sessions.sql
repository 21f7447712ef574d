-- uses: live_records_decode
WITH paused AS (
    SELECT *, epoch_us(received_at) - epoch_us(lag(received_at) OVER (
        PARTITION BY source_address, source_port, destination_address, destination_port, protocol
        ORDER BY received_at
    )) AS pause
    FROM live_records_decode
), in_sessions AS (
    SELECT *, max(received_at) FILTER (pause IS NULL OR pause > 60000000) OVER (
        PARTITION BY source_address, source_port, destination_address, destination_port, protocol
        ORDER BY received_at
    ) AS session_start
    FROM paused
)
SELECT source_address, source_port, destination_address, destination_port, protocol, session_start,
    max(received_at) AS last_received_at, count(*) AS records,
    sum(packets)::BIGINT AS total_packets, sum(bytes)::BIGINT AS total_bytes,
    sum(duration) AS total_duration
FROM in_sessions
GROUP BY ALL
