-- uses: latest_live_records
WITH marked AS (
    SELECT *, last_second = max(last_second) OVER () AS active FROM latest_live_records
), zeroed AS (
    SELECT * REPLACE (
        if(active, packets, 0) AS packets, if(active, bytes, 0) AS bytes,
        if(active, duration, 0) AS duration, if(active, rate, 0) AS rate
    )
    FROM marked
)
SELECT source_address, source_port, destination_address, destination_port, protocol, total_packets,
    total_bytes, total_duration, packets AS last_packets, bytes AS last_bytes,
    duration AS last_duration, rate AS last_rate, score, flagged
FROM (SELECT *, {live_scoring} FROM zeroed)
