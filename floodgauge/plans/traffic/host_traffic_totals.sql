-- uses: usable_records
SELECT destination_address, coalesce(sum(bytes) FILTER (is_ddos), 0)::BIGINT AS ddos_bytes,
    coalesce(sum(bytes) FILTER (NOT is_ddos), 0)::BIGINT AS legit_bytes,
    ddos_bytes / 1024 AS ddos_kb, sum(bytes) / 1024 AS total_kb,
    ddos_kb / nullif(total_kb, 0) * 100 AS ddos_percent
FROM usable_records
GROUP BY destination_address
