-- uses: capture_ingest, scored_captures
WITH running AS (
    SELECT *, sum(packets) OVER so_far AS total_packets, sum(bytes) OVER so_far AS total_bytes,
        sum(duration) OVER so_far AS total_duration
    FROM capture_ingest
    WINDOW so_far AS (
        PARTITION BY source_address, source_port, destination_address, destination_port, protocol
        ORDER BY line_id
    )
)
SELECT live.is_ddos, live.flagged AS live_flagged,
    CASE batch.flagged WHEN true THEN 'flagged' WHEN false THEN 'unflagged' ELSE 'unscored' END
        AS batch_verdict,
    count(*) AS records
FROM (SELECT *, {live_scoring} FROM running) live
LEFT JOIN scored_captures batch USING (line_id)
GROUP BY ALL
