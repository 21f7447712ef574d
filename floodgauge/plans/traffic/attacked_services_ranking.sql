-- uses: service_attacks, port_catalog_load
SELECT line_no,
    row_number() OVER (ORDER BY records DESC, description DESC, port, c.protocol, line_no) AS place,
    destination_port, c.protocol, description, records,
    (sum(records) OVER ())::BIGINT AS matched_total, records / matched_total * 100 AS "percent"
FROM service_attacks s
JOIN port_catalog_load c ON c.port = s.destination_port AND c.protocol = s.protocol
