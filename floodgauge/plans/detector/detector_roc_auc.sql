-- The rank-sum form of the area, with tied values sharing their mean rank.
-- uses: record_scores
WITH ranked AS (
    SELECT predictor, is_ddos, rank() OVER (PARTITION BY predictor ORDER BY value)
        + (count(*) OVER (PARTITION BY predictor, value) - 1) / 2 AS mean_rank
    FROM (UNPIVOT record_scores ON COLUMNS('^(score|w_.*)$') INTO NAME predictor VALUE value)
)
SELECT predictor, count(*) FILTER (is_ddos) AS ddos_records,
    count(*) FILTER (NOT is_ddos) AS legit_records,
    (sum(mean_rank) FILTER (is_ddos) - ddos_records * (ddos_records + 1) / 2)
        / nullif(ddos_records * legit_records, 0) AS auc
FROM unnest([
    'score', 'w_port', 'w_address', 'w_packets', 'w_bytes', 'w_rate', 'w_byte_rate', 'w_flow_rate',
    'w_flow_byte_rate'
]) predictors(predictor)
LEFT JOIN ranked USING (predictor)
GROUP BY predictor
