-- uses: scored_records
SELECT slice_by, item, count(*) FILTER (flagged AND is_ddos) AS tp,
    count(*) FILTER (flagged AND NOT is_ddos) AS fp,
    count(*) FILTER (NOT flagged AND is_ddos) AS fn,
    count(*) FILTER (NOT flagged AND NOT is_ddos) AS tn, tp / nullif(tp + fp, 0) AS precision_rate,
    tp / nullif(tp + fn, 0) AS recall, tn / nullif(tn + fp, 0) AS specificity,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM (
    SELECT flagged, is_ddos, unnest(['all', 'protocol', 'subcategory']) AS slice_by,
        unnest(['all', protocol, coalesce(nullif(upper(trim(subcategory, ' ')), ''), 'UNKNOWN')])
            AS item
    FROM scored_records
)
GROUP BY slice_by, item
