-- The fitted parameters as one row. A feature without a spread has no profile.
-- uses: detector_fit
SELECT max(chosen) FILTER (parameter_name = 'port')::BIGINT AS port,
    list(chosen) FILTER (parameter_name LIKE 'address%') AS addresses,
    map_from_entries(list((parameter_name, [mean, 3 * stddev])) FILTER (stddev > 0)) AS profiles
FROM detector_fit
