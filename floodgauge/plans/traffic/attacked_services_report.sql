-- uses: capture_ingest, port_catalog_load
WITH pairs AS (
    SELECT port || ' - ' || c.protocol AS service, description, count(*) AS records,
        row_number() OVER (ORDER BY count(*) DESC, description DESC, port, c.protocol) AS place
    FROM capture_ingest r
    JOIN port_catalog_load c ON c.port = r.destination_port AND c.protocol = r.protocol
    WHERE is_ddos
    GROUP BY line_no, port, c.protocol, description
), shown AS (
    SELECT place, service, description, records FROM pairs WHERE place <= 2
    UNION ALL
    SELECT 3, 'other', 'other', coalesce(sum(records) FILTER (place > 2), 0)
    FROM pairs
    HAVING count(*) > 0
), shares AS (
    SELECT *, records / sum(records) OVER () * 100 AS "percent" FROM shown
)
SELECT place::INT AS place, service, description, records::BIGINT AS records, "percent",
    CASE WHEN place = 3 THEN 'other - other'
        ELSE service || ' (' || "percent"::VARCHAR::DECIMAL(18, 2) || '%) - ' || description
    END AS label
FROM shares
