-- The scorable capture records with all their columns, weights and the verdict.
-- uses: capture_ingest, flow_totals_merge
SELECT *, {fixed_scoring}
FROM (
    SELECT r.*, if(duration > 0, bytes / duration, 0) AS byte_rate, flow_rate, flow_byte_rate
    FROM capture_ingest r
    JOIN flow_totals_merge
        USING (source_address, source_port, destination_address, destination_port, protocol)
)
