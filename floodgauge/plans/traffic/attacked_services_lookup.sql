-- uses: attacked_services_ranking
SELECT destination_port, protocol, arg_max(description, line_no) AS description, records
FROM attacked_services_ranking
GROUP BY ALL
