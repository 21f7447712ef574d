-- uses: scored_records
WITH matrices AS (
    SELECT step::INT AS cutoff_percent, count(*) FILTER (score > step / 100 AND is_ddos) AS tp,
        count(*) FILTER (score > step / 100 AND NOT is_ddos) AS fp,
        count(*) FILTER (score <= step / 100 AND is_ddos) AS fn,
        count(*) FILTER (score <= step / 100 AND NOT is_ddos) AS tn,
        count(*) FILTER (score = step / 100) AS at_cutoff,
        (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS balanced_accuracy
    FROM range(101) steps(step)
    LEFT JOIN (SELECT score, is_ddos, unnest(range(101)) AS step FROM scored_records) USING (step)
    GROUP BY step
)
SELECT *, balanced_accuracy IS NOT NULL
    AND row_number() OVER (ORDER BY tp * (tn + fp) + tn * (tp + fn) DESC, cutoff_percent) = 1
    AS is_best
FROM matrices
