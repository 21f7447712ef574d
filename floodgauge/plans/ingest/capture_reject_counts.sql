-- uses: capture_fields
SELECT file_name, outcome, count(*) AS line_count, min(line_id) AS first_line_id,
    count(*) / sum(count(*)) OVER (PARTITION BY file_name) * 100 AS "percent"
FROM capture_fields
GROUP BY file_name, outcome
