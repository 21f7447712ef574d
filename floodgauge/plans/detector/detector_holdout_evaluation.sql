-- uses: fitted_detector, usable_records, featured_records, capture_ingest, scored_captures
WITH pooled AS (
    SELECT 'training' AS data_set, * FROM featured_records
    UNION ALL BY NAME
    SELECT 'holdout' AS data_set, * FROM scored_captures
), verdicts AS (
    SELECT data_set, is_ddos, {fitted_scoring}
    FROM (SELECT *, (SELECT fitted_detector FROM fitted_detector) AS fit FROM pooled)
), sizes AS (
    SELECT 'training' AS data_set, count(*) AS records FROM usable_records
    UNION ALL
    SELECT 'holdout', count(*) FROM capture_ingest
)
SELECT data_set, count(*) FILTER (fitted_flagged AND is_ddos) AS tp,
    count(*) FILTER (fitted_flagged AND NOT is_ddos) AS fp,
    count(*) FILTER (NOT fitted_flagged AND is_ddos) AS fn,
    count(*) FILTER (NOT fitted_flagged AND NOT is_ddos) AS tn,
    max(records) - count(is_ddos) AS unscored
FROM sizes LEFT JOIN verdicts USING (data_set)
GROUP BY data_set
