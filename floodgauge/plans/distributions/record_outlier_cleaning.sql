-- uses: usable_records
WITH long AS (
    SELECT record_id, is_ddos, packets, bytes,
        unnest(['packets', 'bytes', 'rate', 'byte_rate']) AS variable,
        unnest([packets, bytes, rate, if(duration > 0, bytes / duration, NULL)]) AS value
    FROM usable_records
), quartiles AS (
    SELECT is_ddos, variable, list(value ORDER BY value)[count(value) // 4 + 1] AS q1,
        list(value ORDER BY value)[3 * count(value) // 4 + 1] AS q3
    FROM long
    GROUP BY ALL
), marked AS (
    SELECT *, value > q1 - 1.5 * (q3 - q1) AND value < q3 + 1.5 * (q3 - q1) AS inside
    FROM long JOIN quartiles USING (is_ddos, variable)
)
SELECT record_id, is_ddos, max(packets) FILTER (inside AND variable = 'packets') AS packets,
    max(bytes) FILTER (inside AND variable = 'bytes') AS bytes,
    max(value) FILTER (inside AND variable = 'rate') AS rate,
    max(value) FILTER (inside AND variable = 'byte_rate') AS byte_rate
FROM marked
GROUP BY record_id, is_ddos
