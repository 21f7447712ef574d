-- uses: capture_ingest, source_blocklist
SELECT destination_address, count(*) FILTER (is_ddos) AS ddos_records,
    count(*) FILTER (is_ddos AND blocked) AS ddos_blocked,
    count(*) FILTER (NOT is_ddos) AS legit_records,
    count(*) FILTER (NOT is_ddos AND blocked) AS legit_blocked,
    count(DISTINCT source_address) FILTER (is_ddos AND NOT blocked) AS unlisted_attackers
FROM (
    SELECT *, source_address IN (SELECT source_address FROM source_blocklist) AS blocked
    FROM capture_ingest
)
GROUP BY destination_address
