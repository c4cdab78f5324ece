SELECT id, card_id, amount::DOUBLE AS amount, count(*) OVER history AS prior_txns,
    avg(amount::DOUBLE) OVER history AS prior_mean,
    (amount::DOUBLE - prior_mean) / nullif(stddev_samp(amount::DOUBLE) OVER history, 0) AS z_score
FROM txns
WHERE card_id IS NOT NULL AND date IS NOT NULL AND amount > 0
WINDOW history AS (PARTITION BY card_id ORDER BY date, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY prior_txns >= 20 AND min(amount) OVER history < max(amount) OVER history AND z_score > 4
