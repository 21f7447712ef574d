-- uses: capture_values
WITH sorted AS (
    SELECT traffic_type, variable, count(*) AS n, list(value ORDER BY value) AS v
    FROM capture_values
    GROUP BY ALL
), quartiles AS (
    SELECT traffic_type, variable, n, v[1] AS min_value, v[n // 4 + 1] AS q1, v[n // 2 + 1] AS q2,
        v[3 * n // 4 + 1] AS q3, v[n] AS max_value, q1 - 1.5 * (q3 - q1) AS lower_fence,
        q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM sorted
)
SELECT q.*, count(value) AS kept, avg(value) AS mean, stddev_pop(value) AS stddev
FROM quartiles q
LEFT JOIN capture_values v ON v.traffic_type = q.traffic_type AND v.variable = q.variable
    AND value > lower_fence AND value < upper_fence
GROUP BY ALL
