-- uses: scored_records
SELECT source_address, count(*) AS records, count(*) FILTER (flagged) AS flagged_records,
    count(DISTINCT destination_address) FILTER (flagged) AS targets,
    min(start_time) FILTER (flagged) AS first_flagged,
    max(start_time) FILTER (flagged) AS last_flagged,
    coalesce(sum(bytes) FILTER (NOT is_ddos), 0)::BIGINT AS legit_bytes
FROM scored_records
GROUP BY source_address
HAVING flagged_records >= 10 AND flagged_records > records - flagged_records
