-- uses: live_records_decode, port_catalog_load
SELECT destination_port, protocol, description, count(*) AS records,
    sum(packets)::BIGINT AS total_packets, sum(bytes)::BIGINT AS total_bytes
FROM live_records_decode
LEFT JOIN (
    SELECT port AS destination_port, protocol, arg_max(description, line_no) AS description
    FROM port_catalog_load
    GROUP BY ALL
) USING (destination_port, protocol)
GROUP BY ALL
