-- The collector's usable rows with their class.
SELECT *, coalesce(attack = 1, false) AS is_ddos
FROM flow_records
WHERE protocol IN ('tcp', 'udp') AND isfinite(duration) AND isfinite(rate)
    AND start_time IS NOT NULL AND end_time IS NOT NULL
    AND source_address IS NOT NULL AND destination_address IS NOT NULL
    AND source_port IS NOT NULL AND destination_port IS NOT NULL
    AND packets IS NOT NULL AND bytes IS NOT NULL
