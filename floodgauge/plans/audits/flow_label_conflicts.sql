-- uses: usable_records
SELECT source_address, source_port, destination_address, destination_port, protocol,
    count(*) FILTER (is_ddos) AS ddos_records, count(*) FILTER (NOT is_ddos) AS legit_records,
    count(*) FILTER (changed) AS label_changes, min(start_time) FILTER (changed) AS first_change
FROM (
    SELECT *, is_ddos <> lag(is_ddos) OVER (
        PARTITION BY source_address, source_port, destination_address, destination_port, protocol
        ORDER BY start_time, record_id
    ) AS changed
    FROM usable_records
)
GROUP BY ALL
HAVING ddos_records > 0 AND legit_records > 0
