-- uses: catalog_fields
SELECT line_no, port, protocol, description
FROM catalog_fields
WHERE port IS NOT NULL AND description IS NOT NULL
