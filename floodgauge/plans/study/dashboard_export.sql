-- uses: traffic_share_report, attack_protocol_report, attacked_services_report
-- uses: attacked_hosts_report, feature_fits
SELECT 'traffic' AS summary, traffic_type AS item, 'count' AS measure, records::DOUBLE AS figure,
    NULL::VARCHAR AS description, "percent" AS percent_of_total
FROM traffic_share_report
UNION ALL
SELECT 'protocols', protocol, 'count', records, NULL, percent_of_ddos FROM attack_protocol_report
UNION ALL
SELECT 'services', if(place = 3, 'Other', service), 'count', records,
    if(place = 3, 'N/A', description), "percent"
FROM attacked_services_report
UNION ALL
SELECT 'ips', destination_address, unnest(['total', 'ddos']), unnest([total_kb, ddos_kb]),
    NULL, NULL
FROM attacked_hosts_report
UNION ALL
SELECT 'gaussians', traffic_type || ' ' || variable, unnest(['mean', 'stddev']),
    unnest([mean, stddev]), NULL, NULL
FROM feature_fits
