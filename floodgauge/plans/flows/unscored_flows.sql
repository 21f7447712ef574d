-- uses: usable_records
SELECT source_address, source_port, destination_address, destination_port, protocol,
    count(*) AS records, count(*) FILTER (is_ddos) AS ddos_records,
    sum(bytes)::BIGINT AS total_bytes
FROM usable_records
GROUP BY ALL
HAVING max(duration) <= 0
