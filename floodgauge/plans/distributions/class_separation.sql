-- uses: feature_values
WITH counts AS (
    SELECT feature, value, count(*) FILTER (is_ddos) AS ddos, count(*) FILTER (NOT is_ddos) AS legit
    FROM feature_values
    GROUP BY ALL
), shares AS (
    SELECT *, sum(ddos) OVER up_to / nullif(sum(ddos) OVER whole, 0) AS of_ddos,
        sum(legit) OVER up_to / nullif(sum(legit) OVER whole, 0) AS of_legit
    FROM counts
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY value)
)
SELECT feature, coalesce(sum(ddos), 0)::BIGINT AS ddos_records,
    coalesce(sum(legit), 0)::BIGINT AS legit_records, max(abs(of_ddos - of_legit)) AS distance
FROM unnest(['packets', 'bytes', 'rate', 'byte_rate', 'flow_rate', 'flow_byte_rate']) t(feature)
LEFT JOIN shares USING (feature)
GROUP BY feature
