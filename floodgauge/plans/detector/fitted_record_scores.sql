-- uses: fitted_detector, scored_captures
WITH weighed AS (
    SELECT *, {fitted_scoring}, [
        1 - least(abs(x[1] - fit.profiles[x[2]][1]) / fit.profiles[x[2]][2], 1)
        FOR x IN list_zip(
            [packets, bytes, rate, byte_rate, flow_rate, flow_byte_rate],
            ['packets', 'bytes', 'rate', 'byte_rate', 'flow_rate', 'flow_byte_rate']
        )
    ] AS near
    FROM (SELECT *, (SELECT fitted_detector FROM fitted_detector) AS fit FROM scored_captures)
)
SELECT line_id, is_ddos, coalesce(destination_port = fit.port, false)::DOUBLE AS w_port,
    coalesce(list_contains(fit.addresses, destination_address), false)::DOUBLE AS w_address,
    near[1] AS w_packets, near[2] AS w_bytes, near[3] AS w_rate, near[4] AS w_byte_rate,
    near[5] AS w_flow_rate, near[6] AS w_flow_byte_rate, fitted_score AS score,
    fitted_flagged AS flagged
FROM weighed
