SELECT threshold::DOUBLE AS threshold, count(*) AS flagged_txns, count(*) FILTER (is_fraud) AS caught_fraud,
    100 * caught_fraud / flagged_txns AS precision_pct,
    100 * caught_fraud / (SELECT count(amount) FROM judged WHERE is_fraud) AS recall_pct
FROM (SELECT DISTINCT amount AS threshold FROM judged WHERE is_fraud)
JOIN judged ON amount >= threshold AND is_fraud IS NOT NULL
GROUP BY threshold
