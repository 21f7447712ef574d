-- uses: capture_ingest
SELECT min(start_time) AS first_start, max(start_time) AS last_start,
    (epoch_us(last_start) - epoch_us(first_start)) / 1e6 AS span_seconds
FROM capture_ingest
WHERE is_ddos
