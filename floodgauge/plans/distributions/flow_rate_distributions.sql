-- uses: flow_totals_merge
SELECT traffic_type, variable, count(*) AS flows, avg(value) AS mean, stddev_pop(value) AS stddev
FROM (
    SELECT if(is_ddos, 'DDoS', 'Legit') AS traffic_type,
        unnest(['flow_rate', 'flow_byte_rate']) AS variable,
        unnest([flow_rate, flow_byte_rate]) AS value
    FROM flow_totals_merge
)
GROUP BY ALL
