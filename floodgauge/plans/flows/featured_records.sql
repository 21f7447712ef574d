-- The collector's scorable records with all their columns and features.
-- uses: usable_records, flow_rates
SELECT r.*, CASE WHEN duration > 0 THEN bytes / duration ELSE 0 END AS byte_rate, flow_rate,
    flow_byte_rate
FROM usable_records r
JOIN flow_rates USING (source_address, source_port, destination_address, destination_port, protocol)
