-- uses: usable_records, flow_rates, record_outlier_cleaning
WITH ports AS (
    SELECT destination_port FROM usable_records WHERE is_ddos
    GROUP BY ALL ORDER BY count(*) DESC, destination_port LIMIT 1
), hosts AS (
    SELECT destination_address,
        row_number() OVER (ORDER BY sum(bytes) DESC, destination_address) AS place
    FROM usable_records
    WHERE is_ddos
    GROUP BY destination_address
), samples AS (
    SELECT unnest(['packets', 'bytes', 'rate', 'byte_rate']) AS variable,
        unnest([packets, bytes, rate, byte_rate]) AS value
    FROM record_outlier_cleaning
    WHERE is_ddos
    UNION ALL
    SELECT unnest(['flow_rate', 'flow_byte_rate']), unnest([flow_rate, flow_byte_rate])
    FROM flow_rates
    WHERE is_ddos
)
SELECT 'port' AS parameter_name, destination_port::VARCHAR AS chosen, NULL::DOUBLE AS mean,
    NULL::DOUBLE AS stddev
FROM ports
UNION ALL
SELECT 'address_' || place, destination_address, NULL, NULL FROM hosts WHERE place <= 4
UNION ALL
SELECT variable, NULL, avg(value), stddev_pop(value)
FROM samples
WHERE value IS NOT NULL
GROUP BY variable
