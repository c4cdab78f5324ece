SELECT id, merchant_id, count(is_fraud) OVER history AS prior_labelled,
    count(*) FILTER (is_fraud) OVER history AS prior_fraud,
    100 * prior_fraud / nullif(prior_labelled, 0) AS prior_rate_pct
FROM judged
WHERE merchant_id IS NOT NULL AND date IS NOT NULL
WINDOW history AS (
    PARTITION BY merchant_id ORDER BY date::DATE - DATE '1970-01-01' RANGE BETWEEN 90 PRECEDING AND 1 PRECEDING
)
