-- uses: usable_records
SELECT coalesce(hour_text, 'all') AS start_hour, coalesce(class_name, 'all') AS traffic_type,
    coalesce(transport, 'all') AS protocol, count(*) AS records, count(DISTINCT flow) AS flows,
    sum(packets)::BIGINT AS total_packets, sum(bytes)::BIGINT AS total_bytes
FROM (
    SELECT strftime(start_time, '%Y-%m-%d %H:00') AS hour_text,
        if(is_ddos, 'DDoS', 'Legit') AS class_name, protocol AS transport, packets, bytes,
        (source_address, source_port, destination_address, destination_port, protocol) AS flow
    FROM usable_records
)
GROUP BY CUBE (hour_text, class_name, transport)
HAVING count(*) > 0
