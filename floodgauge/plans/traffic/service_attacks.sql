-- The collector's attack records per service.
-- uses: usable_records
SELECT destination_port, protocol, count(*) AS records
FROM usable_records
WHERE is_ddos
GROUP BY ALL
