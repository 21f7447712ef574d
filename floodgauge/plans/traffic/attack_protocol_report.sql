-- uses: capture_ingest
WITH counts AS (
    SELECT unnest(['TCP', 'UDP']) AS name, count(*) AS everything,
        count(*) FILTER (is_ddos) AS attacks,
        unnest([
            count(*) FILTER (is_ddos AND protocol = 'tcp'),
            count(*) FILTER (is_ddos AND protocol = 'udp')
        ]) AS records
    FROM capture_ingest
)
SELECT name AS protocol, records, records / attacks * 100 AS percent_of_ddos,
    records / everything * 100 AS percent_of_all,
    name || ': (' || percent_of_ddos::VARCHAR::DECIMAL(18, 2) || '%)' AS label
FROM counts
WHERE attacks > 0
