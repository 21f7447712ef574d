-- uses: traffic_share_report, attack_protocol_report, attacked_services_report
-- uses: attacked_hosts_report, flow_rate_distributions, attack_time_span, record_distributions
-- uses: detector_evaluation
SELECT 'traffic_share_report' AS analysis, traffic_type AS item,
    unnest(['records', 'percent']) AS measure, unnest([records, "percent"]) AS figure
FROM traffic_share_report
UNION ALL
SELECT 'attack_protocol_report', protocol, unnest(['records', 'percent_of_ddos', 'percent_of_all']),
    unnest([records, percent_of_ddos, percent_of_all])
FROM attack_protocol_report
UNION ALL
SELECT 'attacked_services_report', place::VARCHAR, unnest(['records', 'percent']),
    unnest([records, "percent"])
FROM attacked_services_report
UNION ALL
SELECT 'attacked_hosts_report', destination_address, unnest(['chart_order', 'total_kb', 'ddos_kb']),
    unnest([chart_order, total_kb, ddos_kb])
FROM attacked_hosts_report
UNION ALL
SELECT 'flow_rate_distributions', traffic_type || '/' || variable,
    unnest(['flows', 'mean', 'stddev']), unnest([flows, mean, stddev])
FROM flow_rate_distributions
UNION ALL
SELECT 'attack_time_span', 'all', 'span_seconds', span_seconds FROM attack_time_span
UNION ALL
SELECT 'record_distributions', traffic_type || '/' || variable,
    unnest([
        'n', 'min_value', 'q1', 'q2', 'q3', 'max_value', 'lower_fence', 'upper_fence', 'kept',
        'mean', 'stddev'
    ]),
    unnest([n, min_value, q1, q2, q3, max_value, lower_fence, upper_fence, kept, mean, stddev])
FROM record_distributions
UNION ALL
SELECT 'detector_evaluation', 'all', unnest(['tp', 'fp', 'fn', 'tn', 'unscored']),
    unnest([tp, fp, fn, tn, unscored])
FROM detector_evaluation
