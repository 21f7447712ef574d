-- uses: latest_live_records
SELECT source_address, source_port, destination_address, destination_port, protocol, records,
    total_packets, total_bytes, total_duration, received_at AS last_received_at
FROM latest_live_records
