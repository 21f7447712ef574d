-- uses: scored_records
SELECT record_id, is_ddos, w_port, w_address, w_packets, w_bytes, w_rate, w_byte_rate, w_flow_rate,
    w_flow_byte_rate, score, flagged
FROM scored_records
