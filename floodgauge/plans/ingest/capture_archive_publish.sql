-- uses: capture_ingest
SELECT file_name, count(*) AS records, count(*) FILTER (is_ddos) AS ddos_records,
    try_cast(sum(packets) AS BIGINT) AS total_packets, try_cast(sum(bytes) AS BIGINT) AS total_bytes,
    min(start_time) AS first_start, max(start_time) AS last_start
FROM capture_ingest
GROUP BY file_name
