-- uses: live_score_history
WITH qualifying AS (
    SELECT DISTINCT source_address, second_start
    FROM live_score_history
    WINDOW recent AS (
        PARTITION BY source_address ORDER BY second_start RANGE INTERVAL 299 SECOND PRECEDING
    )
    QUALIFY flagged AND sum(flagged::INT) OVER recent >= 10
        AND 2 * sum(flagged::INT) OVER recent > count(*) OVER recent
), openings AS (
    SELECT *, if(
        second_start - lag(second_start) OVER in_order <= INTERVAL 300 SECOND, NULL, second_start
    ) AS opening
    FROM qualifying
    WINDOW in_order AS (PARTITION BY source_address ORDER BY second_start)
)
SELECT source_address, listed_at, max(second_start) + INTERVAL 300 SECOND AS expires_at,
    max(second_start) + INTERVAL 300 SECOND > (SELECT max(received_at) FROM live_records_decode)
        AS active
FROM (
    SELECT *, max(opening) OVER (PARTITION BY source_address ORDER BY second_start) AS listed_at
    FROM openings
)
GROUP BY source_address, listed_at
