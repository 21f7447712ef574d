-- uses: catalog_fields
SELECT line_no, line, CASE WHEN port IS NULL THEN 'port' ELSE 'short' END AS reason
FROM catalog_fields
WHERE port IS NULL OR description IS NULL
