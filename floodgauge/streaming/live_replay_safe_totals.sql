-- uses: live_records_decode
SELECT destination_address, count(*) AS records, sum(packets)::BIGINT AS total_packets,
    sum(bytes)::BIGINT AS total_bytes, sum(copies - 1)::BIGINT AS replayed_rows
FROM (SELECT *, count(*) AS copies FROM live_records_decode GROUP BY ALL)
GROUP BY destination_address
