-- uses: service_attacks, port_catalog_load
SELECT s.*, records / (SELECT sum(records) FROM service_attacks) * 100 AS percent_of_ddos,
    destination_port IN (SELECT port FROM port_catalog_load) AS port_listed
FROM service_attacks s
ANTI JOIN port_catalog_load c ON c.port = s.destination_port AND c.protocol = s.protocol
