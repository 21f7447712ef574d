-- uses: fitted_detector, latest_live_records
WITH fixed AS (
    SELECT *, (SELECT fitted_detector FROM fitted_detector) AS fit, {live_scoring}
    FROM latest_live_records
)
SELECT source_address, source_port, destination_address, destination_port, protocol,
    score AS fixed_score, flagged AS fixed_flagged, {fitted_scoring}
FROM fixed
