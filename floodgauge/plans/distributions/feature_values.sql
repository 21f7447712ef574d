-- One row per scorable record of the collector and feature.
-- uses: featured_records
SELECT record_id, is_ddos, unnest(range(6)) AS feature_no,
    unnest(['packets', 'bytes', 'rate', 'byte_rate', 'flow_rate', 'flow_byte_rate']) AS feature,
    unnest([packets, bytes, rate, byte_rate, flow_rate, flow_byte_rate]) AS value
FROM featured_records
