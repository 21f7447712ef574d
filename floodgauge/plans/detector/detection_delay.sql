-- uses: episode_records, record_scores
SELECT destination_address, episode_start, count(*) AS records,
    count(*) FILTER (flagged) AS flagged_records,
    (epoch_us(min(noticed_at)) - epoch_us(episode_start)) / 1e6 AS delay_seconds,
    sum(if(start_time >= noticed_at, 0, bytes))::BIGINT AS bytes_before
FROM (
    SELECT *, min(start_time) FILTER (flagged) OVER (
        PARTITION BY destination_address, episode_start
    ) AS noticed_at
    FROM episode_records LEFT JOIN record_scores USING (record_id)
)
GROUP BY destination_address, episode_start
