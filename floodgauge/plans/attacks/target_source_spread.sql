-- uses: usable_records
WITH per_source AS (
    SELECT destination_address, time_bucket(INTERVAL 5 MINUTES, start_time) AS window_start,
        source_address, count(*) AS n
    FROM usable_records
    GROUP BY ALL
), shares AS (
    SELECT *, n / sum(n) OVER (PARTITION BY destination_address, window_start) AS p FROM per_source
)
SELECT destination_address, window_start, sum(n)::BIGINT AS records, count(*) AS sources,
    max(p) AS top_share, sum(-p * log2(p)) AS entropy_bits
FROM shares
GROUP BY ALL
