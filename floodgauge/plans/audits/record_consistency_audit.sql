WITH broken AS (
    SELECT record_id, unnest([
        if(source_port NOT BETWEEN 0 AND 65535 OR destination_port NOT BETWEEN 0 AND 65535,
            'port_range', NULL),
        if(packets <= 0 OR bytes <= 0, 'not_positive', NULL),
        if(NOT isfinite(duration) OR NOT isfinite(rate), 'not_finite', NULL),
        if(duration < 0, 'negative_duration', NULL),
        if(end_time < start_time, 'end_before_start', NULL),
        if(source_packets::HUGEINT + destination_packets <> packets, 'packet_sides', NULL),
        if(source_bytes::HUGEINT + destination_bytes <> bytes, 'byte_sides', NULL),
        if(attack IS NULL OR attack NOT IN (0, 1), 'label', NULL)
    ]) AS rule_name
    FROM flow_records
)
SELECT rule_name, count(record_id) AS violations, min(record_id) AS first_record_id
FROM unnest([
    'port_range', 'not_positive', 'not_finite', 'negative_duration', 'end_before_start',
    'packet_sides', 'byte_sides', 'label'
]) rules(rule_name)
LEFT JOIN broken USING (rule_name)
GROUP BY rule_name
