-- uses: record_distributions, capture_values
WITH bands AS (
    SELECT *, unnest(range(-4, 4))::INT AS band,
        unnest([0.00135, 0.0214, 0.135905, 0.341345, 0.341345, 0.135905, 0.0214, 0.00135])::DOUBLE
            AS expected_share
    FROM record_distributions
    WHERE stddev > 0
)
SELECT b.traffic_type, b.variable, band, count(value) AS observed,
    count(value) / max(n) AS observed_share, expected_share
FROM bands b
LEFT JOIN capture_values v ON v.traffic_type = b.traffic_type AND v.variable = b.variable
    AND band = greatest(-4, least(3, floor((value - mean) / stddev)))
GROUP BY ALL
