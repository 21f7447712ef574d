-- uses: latest_live_records
WITH summed AS (
    SELECT * REPLACE (second_packets AS packets, second_bytes AS bytes, second_duration AS duration)
    FROM latest_live_records
)
SELECT source_address, source_port, destination_address, destination_port, protocol, last_second,
    second_packets, second_bytes, second_duration, score, flagged
FROM (SELECT *, {live_scoring} FROM summed)
