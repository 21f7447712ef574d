-- uses: feature_fits, traffic_share_report, feature_values
WITH fits AS (
    SELECT variable AS feature, if(traffic_type = 'DDoS', 1, -1) AS side, mean, stddev
    FROM feature_fits
    WHERE stddev > 0
    QUALIFY count(*) OVER (PARTITION BY variable) = 2
), prior AS (
    SELECT ln(nullif(max(records) FILTER (traffic_type = 'DDoS'), 0)
        / nullif(max(records) FILTER (traffic_type = 'Legit'), 0)) AS odds
    FROM traffic_share_report
), summed AS (
    SELECT record_id, is_ddos, (SELECT odds FROM prior)
        + coalesce(sum(side * (-ln(stddev) - 0.5 * pow((value - mean) / stddev, 2))), 0) AS log_odds
    FROM feature_values LEFT JOIN fits USING (feature)
    GROUP BY record_id, is_ddos
)
SELECT *, log_odds > 0 AS flagged FROM summed WHERE log_odds IS NOT NULL
