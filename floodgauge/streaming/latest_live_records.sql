-- Each live flow's latest record, with the sums of the whole flow and of that record's second.
-- uses: live_records_decode
SELECT *, count(*) OVER flow AS records, (sum(packets) OVER flow)::BIGINT AS total_packets,
    (sum(bytes) OVER flow)::BIGINT AS total_bytes, sum(duration) OVER flow AS total_duration,
    date_trunc('second', received_at) AS last_second,
    (sum(packets) OVER flow_second)::BIGINT AS second_packets,
    (sum(bytes) OVER flow_second)::BIGINT AS second_bytes,
    sum(duration) OVER flow_second AS second_duration
FROM live_records_decode
WINDOW flow AS (
    PARTITION BY source_address, source_port, destination_address, destination_port, protocol
), flow_second AS (
    PARTITION BY source_address, source_port, destination_address, destination_port, protocol,
        date_trunc('second', received_at)
)
QUALIFY row_number() OVER (flow ORDER BY received_at DESC, line_id DESC) = 1
