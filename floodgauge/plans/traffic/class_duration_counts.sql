-- uses: usable_records
SELECT count(*) AS records, count(*) FILTER (is_ddos) AS ddos_records,
    count(*) FILTER (NOT is_ddos) AS legit_records,
    count(*) FILTER (is_ddos AND duration > 0) AS ddos_timed,
    count(*) FILTER (NOT is_ddos AND duration > 0) AS legit_timed,
    (SELECT count(*) FROM flow_records) - count(*) AS unusable
FROM usable_records
