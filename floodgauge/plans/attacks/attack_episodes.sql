-- uses: episode_records
SELECT destination_address, episode_start, max(start_time) AS last_start,
    (epoch_us(last_start) - epoch_us(episode_start)) / 1e6 AS span_seconds, count(*) AS records,
    count(DISTINCT source_address) AS sources, sum(bytes)::BIGINT AS total_bytes
FROM episode_records
GROUP BY destination_address, episode_start
