-- The collector's attack records, each with the start of its episode.
-- uses: usable_records
SELECT *, max(start_time) FILTER (opens) OVER (
    PARTITION BY destination_address ORDER BY start_time
) AS episode_start
FROM (
    SELECT *, coalesce(epoch_us(start_time) - epoch_us(lag(start_time) OVER (
        PARTITION BY destination_address ORDER BY start_time
    )) > 300000000, true) AS opens
    FROM usable_records
    WHERE is_ddos
)
