-- uses: scored_captures, capture_ingest
SELECT count(*) FILTER (flagged AND is_ddos) AS tp, count(*) FILTER (flagged AND NOT is_ddos) AS fp,
    count(*) FILTER (NOT flagged AND is_ddos) AS fn,
    count(*) FILTER (NOT flagged AND NOT is_ddos) AS tn,
    (SELECT count(*) FROM capture_ingest) - count(*) AS unscored
FROM scored_captures
