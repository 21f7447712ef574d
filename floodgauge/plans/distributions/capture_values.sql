-- One row per capture record and variable.
-- uses: capture_ingest
SELECT * FROM (
    SELECT if(is_ddos, 'DDoS', 'Legit') AS traffic_type,
        unnest(['packets', 'bytes', 'rate', 'byte_rate']) AS variable,
        unnest([packets, bytes, rate, if(duration > 0, bytes / duration, NULL)]) AS value
    FROM capture_ingest
)
WHERE value IS NOT NULL
