-- uses: capture_ingest
WITH counts AS (
    SELECT unnest(['DDoS', 'Legit']) AS traffic_type, count(*) AS everything,
        unnest([count(*) FILTER (is_ddos), count(*) FILTER (NOT is_ddos)]) AS records
    FROM capture_ingest
)
SELECT traffic_type, records, records / everything * 100 AS "percent",
    traffic_type || ' traffic (' || "percent"::VARCHAR::DECIMAL(18, 4) || '%)' AS label
FROM counts
WHERE everything > 0
