-- uses: usable_records
WITH events AS (
    SELECT destination_address, is_ddos, unnest([start_time, end_time]) AS instant,
        unnest([1, -1]) AS step
    FROM usable_records
    WHERE end_time > start_time
), levels AS (
    SELECT destination_address, (sum(step) OVER so_far)::BIGINT AS peak_open, instant AS peak_at,
        (sum(if(is_ddos, step, 0)) OVER so_far)::BIGINT AS ddos_open
    FROM events
    WINDOW so_far AS (PARTITION BY destination_address ORDER BY instant)
)
SELECT * FROM levels
QUALIFY row_number() OVER (PARTITION BY destination_address ORDER BY peak_open DESC, peak_at) = 1
