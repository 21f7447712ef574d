-- The Gaussians of all six features in both classes of the captures.
-- uses: record_distributions, flow_rate_distributions
SELECT traffic_type, variable, mean, stddev FROM record_distributions
UNION ALL
SELECT traffic_type, variable, mean, stddev FROM flow_rate_distributions
