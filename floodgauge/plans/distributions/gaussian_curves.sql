-- uses: feature_fits
SELECT traffic_type, variable, point_no, point_no * (mean + 3 * stddev) / 100 AS x,
    exp(-0.5 * pow((x - mean) / stddev, 2)) / (stddev * sqrt(2 * pi())) AS density
FROM (SELECT *, unnest(range(101))::INT AS point_no FROM feature_fits WHERE stddev > 0)
