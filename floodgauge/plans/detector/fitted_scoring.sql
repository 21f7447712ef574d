-- The score and verdict for a row of fitted_detector in the column fit; part of a select list.
(
    coalesce(destination_port = fit.port, false)::DOUBLE
    + coalesce(list_contains(fit.addresses, destination_address), false)::DOUBLE
    + list_sum([
        1 - least(abs(x[1] - fit.profiles[x[2]][1]) / fit.profiles[x[2]][2], 1)
        FOR x IN list_zip(
            [packets, bytes, rate, byte_rate, flow_rate, flow_byte_rate],
            ['packets', 'bytes', 'rate', 'byte_rate', 'flow_rate', 'flow_byte_rate']
        )
    ])
) / 8 AS fitted_score,
fitted_score > 0.5 AS fitted_flagged
