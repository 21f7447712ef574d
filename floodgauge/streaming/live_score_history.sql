-- uses: live_records_decode
WITH running AS (
    SELECT *, count(*) OVER flow_second AS records,
        (sum(packets) OVER so_far)::BIGINT AS total_packets,
        (sum(bytes) OVER so_far)::BIGINT AS total_bytes, sum(duration) OVER so_far AS total_duration
    FROM (SELECT *, date_trunc('second', received_at) AS second_start FROM live_records_decode)
    WINDOW so_far AS (
        PARTITION BY source_address, source_port, destination_address, destination_port, protocol
        ORDER BY second_start
    ), flow_second AS (
        PARTITION BY source_address, source_port, destination_address, destination_port, protocol,
            second_start
    )
    QUALIFY row_number() OVER (flow_second ORDER BY received_at DESC, line_id DESC) = 1
)
SELECT source_address, source_port, destination_address, destination_port, protocol, second_start,
    records, total_packets, total_bytes, total_duration, score, flagged
FROM (SELECT *, {live_scoring} FROM running)
