-- uses: usable_records
SELECT source_address, source_port, destination_address, destination_port, protocol,
    bool_or(is_ddos) AS is_ddos, count(*) AS records, sum(packets)::BIGINT AS total_packets,
    sum(bytes)::BIGINT AS total_bytes, sum(duration) AS total_duration,
    sum(packets) / sum(duration) AS flow_rate, sum(bytes) / sum(duration) AS flow_byte_rate
FROM usable_records
WHERE duration > 0
GROUP BY ALL
