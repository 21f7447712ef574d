-- uses: attacked_hosts_report
SELECT destination_address, chart_order, unnest(['Total', 'DDoS']) AS measure,
    unnest([total_kb, ddos_kb]) AS kb
FROM attacked_hosts_report
