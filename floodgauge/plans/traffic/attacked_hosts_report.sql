-- uses: capture_ingest
SELECT destination_address, (row_number() OVER (ORDER BY destination_address))::INT AS chart_order,
    total_kb, ddos_kb
FROM (
    SELECT destination_address, sum(bytes) / 1024 AS total_kb,
        sum(bytes) FILTER (is_ddos) / 1024 AS ddos_kb
    FROM capture_ingest
    GROUP BY destination_address
    HAVING bool_or(is_ddos)
    ORDER BY ddos_kb DESC, destination_address
    LIMIT 5
)
