SELECT first_record_id, last_record_id, copies, bytes * (copies - 1) AS extra_bytes
FROM (
    SELECT * EXCLUDE (record_id), min(record_id) AS first_record_id,
        max(record_id) AS last_record_id, count(*) AS copies
    FROM flow_records
    GROUP BY ALL
)
WHERE copies > 1
