-- uses: attacked_services_ranking
WITH shown AS (
    SELECT place, destination_port || ' - ' || protocol AS service, description, records,
        "percent", 5 AS digits
    FROM attacked_services_ranking
    WHERE place <= 2
    UNION ALL
    SELECT 3, 'Other   ', 'N/A', coalesce(sum(records) FILTER (place > 2), 0) AS rest,
        rest / sum(records) * 100, 4
    FROM attacked_services_ranking
    HAVING count(*) > 0
)
SELECT place::INT AS place,
    '| ' || service || ' | ' || description || repeat(' ', greatest(11 - length(description), 0))
        || ' | ' || rpad(records::VARCHAR, 13, ' ') || ' | '
        || rpad(left(if("percent" > 0 AND "percent" < 0.001, '0.000', "percent"::VARCHAR), digits)
            || '%', 10, ' ')
        || ' |' AS table_line
FROM shown
