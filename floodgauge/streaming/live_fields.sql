-- Every live line with its parsed fields and whether it decodes.
WITH split AS (
    SELECT *, string_split(replace(line, '"', ''), ';') AS f FROM live_lines
), typed AS (
    SELECT *, {parsed_numbers} FROM split
)
SELECT line_id, received_at, f[4] AS source_address, whole[1] AS source_port,
    f[7] AS destination_address, whole[2] AS destination_port, f[3] AS protocol,
    whole[3] AS packets, whole[4] AS bytes, decimals[3] AS duration, decimals[4] AS rate,
    CASE WHEN trunc(decimals[2] * 1000) BETWEEN -62135596800000 AND 253402300799999
        THEN epoch_ms(trunc(decimals[2] * 1000)::BIGINT)
    END AS end_time,
    coalesce(protocol IN ('tcp', 'udp'), false) AND list_count(whole) = 4
        AND duration IS NOT NULL AND rate IS NOT NULL AS is_decoded
FROM typed
