-- uses: feature_values
SELECT a.is_ddos, a.feature AS feature_a, b.feature AS feature_b, count(*) AS records,
    CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
        THEN corr(a.value, b.value)
    END AS correlation
FROM feature_values a
JOIN feature_values b ON a.record_id = b.record_id AND a.feature_no < b.feature_no
GROUP BY ALL
