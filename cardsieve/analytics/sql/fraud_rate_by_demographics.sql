SELECT
    floor((year(date) - birth_year) / 10)::BIGINT * 10 AS age_band,
    floor(yearly_income / 25000)::BIGINT * 25000 AS income_band,
    count(*) AS total_txns,
    count(*) FILTER (is_fraud) AS fraud_txns,
    ((2000000 * fraud_txns + total_txns) // (2 * nullif(total_txns, 0))) / 10000 AS fraud_rate_pct
FROM pairs LEFT JOIN user_rows u ON u.id = client_id
GROUP BY 1, 2
