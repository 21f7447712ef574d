-- uses: featured_records
SELECT record_id, is_ddos, packets, bytes, rate, byte_rate, flow_rate, flow_byte_rate
FROM featured_records
