-- Every capture line with its parsed fields and its outcome in decoding.
WITH split AS (
    SELECT line_id, file_name, string_split(rtrim(replace(line, '"', ''), ';'), ';') AS f
    FROM capture_lines
), typed AS (
    SELECT *, {parsed_numbers} FROM split
), timed AS (
    SELECT *,
        [CASE WHEN trunc(x * 1000) BETWEEN -62135596800000 AND 253402300799999
                THEN epoch_ms(trunc(x * 1000)::BIGINT) END
            FOR x IN decimals[1:2]] AS times
    FROM typed
)
SELECT line_id, file_name, times[1] AS start_time, f[3] AS protocol, f[4] AS source_address,
    whole[1] AS source_port, f[7] AS destination_address, whole[2] AS destination_port,
    whole[3] AS packets, whole[4] AS bytes, times[2] AS end_time, decimals[3] AS duration,
    decimals[4] AS rate, f[35] = '1' AS is_ddos,
    CASE
        WHEN f = [''] THEN 'blank'
        WHEN f[1] = 'stime' THEN 'header'
        WHEN len(f) < 35 THEN 'short'
        WHEN start_time IS NULL THEN 'start_time'
        WHEN protocol NOT IN ('tcp', 'udp') THEN 'protocol'
        WHEN source_port IS NULL THEN 'source_port'
        WHEN destination_port IS NULL THEN 'destination_port'
        WHEN packets IS NULL THEN 'packets'
        WHEN bytes IS NULL THEN 'bytes'
        WHEN end_time IS NULL THEN 'end_time'
        WHEN duration IS NULL THEN 'duration'
        WHEN rate IS NULL THEN 'rate'
        ELSE 'kept'
    END AS outcome
FROM timed
