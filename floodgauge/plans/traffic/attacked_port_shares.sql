-- uses: attacked_services_ranking
SELECT destination_port, sum(records)::BIGINT AS records,
    sum(records) / max(matched_total) * 100 AS percent_of_total,
    CASE WHEN count(DISTINCT description) = 1 THEN min(description) ELSE '*' END AS description
FROM attacked_services_ranking
GROUP BY destination_port
