-- uses: usable_records
SELECT record_id, is_ddos, bytes / duration AS byte_rate,
    row_number() OVER (PARTITION BY is_ddos ORDER BY byte_rate, record_id) - 1 AS value_index,
    count(*) OVER (PARTITION BY is_ddos) AS class_size
FROM usable_records
WHERE duration > 0
