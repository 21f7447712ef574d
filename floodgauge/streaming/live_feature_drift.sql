-- uses: live_records_decode, record_distributions, capture_values
WITH bands AS (
    SELECT *, unnest(range(4))::INT AS band FROM record_distributions WHERE traffic_type = 'DDoS'
), pooled AS (
    SELECT false AS is_live, variable, value FROM capture_values WHERE traffic_type = 'DDoS'
    UNION ALL
    SELECT true, unnest(['packets', 'bytes', 'rate', 'byte_rate']),
        unnest([packets, bytes, rate, if(duration > 0, bytes / duration, NULL)])
    FROM live_records_decode
), counts AS (
    SELECT b.variable, band, count(*) FILTER (NOT is_live) / max(n) AS capture_share,
        count(*) FILTER (is_live) AS live_values
    FROM bands b
    LEFT JOIN pooled p ON p.variable = b.variable
        AND band = (q1 < value)::INT + (q2 < value)::INT + (q3 < value)::INT
    GROUP BY ALL
)
SELECT *, live_values / nullif(sum(live_values) OVER (PARTITION BY variable), 0) AS live_share
FROM counts
