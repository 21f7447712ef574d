-- uses: scored_records
SELECT least(floor(score * 10), 9)::INT AS bin, count(*) AS records,
    count(*) FILTER (is_ddos) AS ddos_records, avg(score) AS mean_score,
    ddos_records / records AS ddos_share, avg(pow(score - is_ddos::INT, 2)) AS squared_error
FROM scored_records
GROUP BY bin
