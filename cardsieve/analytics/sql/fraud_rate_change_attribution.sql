WITH cells AS (
    SELECT year(date)::INTEGER AS txn_year, mcc,
        count(*) / sum(count(*)) OVER (PARTITION BY txn_year) AS share,
        100 * count(*) FILTER (is_fraud) / count(*) AS rate
    FROM pairs
    WHERE date IS NOT NULL
    GROUP BY txn_year, mcc
), years AS (
    SELECT year(date) AS txn_year, 100 * count(*) FILTER (is_fraud) / count(*) AS overall FROM pairs GROUP BY txn_year
), compared AS (
    SELECT coalesce(n.txn_year, b.txn_year + 1) AS txn_year, coalesce(n.mcc, b.mcc) AS mcc,
        coalesce(n.share, 0) AS share, coalesce(b.share, 0) AS share_before,
        coalesce(n.rate, b.rate) AS rate, coalesce(b.rate, n.rate) AS rate_before
    FROM cells n FULL JOIN cells b ON b.txn_year + 1 = n.txn_year AND b.mcc IS NOT DISTINCT FROM n.mcc
)
SELECT c.txn_year, mcc,
    (share - share_before) * (rate_before - earlier.overall) AS mix_effect_pct,
    share * (rate - rate_before) AS rate_effect_pct
FROM compared c
JOIN years earlier ON earlier.txn_year + 1 = c.txn_year
WHERE c.txn_year IN (SELECT txn_year FROM years)
