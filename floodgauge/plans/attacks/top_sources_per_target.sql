-- uses: usable_records
SELECT destination_address,
    (row_number() OVER (
        PARTITION BY destination_address ORDER BY sum(bytes) DESC, source_address
    ))::INT AS place,
    source_address, count(*) AS records, sum(bytes)::BIGINT AS ddos_bytes,
    sum(bytes) / nullif(sum(sum(bytes)) OVER (PARTITION BY destination_address), 0) * 100
        AS percent_of_target
FROM usable_records
WHERE is_ddos
GROUP BY destination_address, source_address
QUALIFY place <= 3
