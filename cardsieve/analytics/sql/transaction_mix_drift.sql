WITH observed AS (
    SELECT year(date)::INTEGER AS txn_year, unnest(['mcc', 'merchant_state', 'use_chip']) AS attribute_name,
        unnest([mcc::VARCHAR, merchant_state, use_chip]) AS bucket
    FROM txns
    WHERE date IS NOT NULL
),
shares AS (
    SELECT y.*, b.bucket,
        (coalesce(c.n, 0) + 0.5) / (y.txns + 0.5 * count(*) OVER (PARTITION BY y.attribute_name, y.txn_year)) AS share
    FROM (SELECT attribute_name, txn_year, count(*) AS txns FROM observed GROUP BY ALL) y
    JOIN (SELECT DISTINCT attribute_name, bucket FROM observed) b ON b.attribute_name = y.attribute_name
    LEFT JOIN (SELECT *, count(*) AS n FROM observed GROUP BY ALL) c
        ON c.attribute_name = y.attribute_name AND c.txn_year = y.txn_year AND c.bucket IS NOT DISTINCT FROM b.bucket
)
SELECT p.attribute_name, p.txn_year, p.txns, sum((p.share - q.share) * ln(p.share / q.share)) AS drift
FROM shares p
JOIN shares q
    ON q.attribute_name = p.attribute_name AND q.txn_year = p.txn_year - 1 AND q.bucket IS NOT DISTINCT FROM p.bucket
GROUP BY ALL
