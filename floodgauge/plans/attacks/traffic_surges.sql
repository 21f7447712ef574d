-- uses: usable_records
WITH minutes AS (
    SELECT destination_address, date_trunc('minute', start_time) AS minute_start,
        count(*) AS records, count(*) FILTER (is_ddos) AS ddos_records,
        sum(bytes)::BIGINT AS total_bytes
    FROM usable_records
    GROUP BY ALL
), history AS (
    SELECT *, coalesce(sum(records) OVER (
        PARTITION BY destination_address ORDER BY minute_start
        RANGE BETWEEN INTERVAL 30 MINUTES PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    ), 0) AS recent
    FROM minutes
)
SELECT * EXCLUDE (recent), recent / 30 AS baseline,
    records >= 10 AND records * 30 > 5 * recent AS is_surge
FROM history
