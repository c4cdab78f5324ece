WITH members (name, label, is_fraud) AS (
    SELECT 'overall_fraud_rate', '', is_fraud FROM pairs
    UNION ALL SELECT 'fraud_rate_by_category', description, is_fraud FROM pairs LEFT JOIN mcc_codes ON mcc_code = mcc
    UNION ALL SELECT 'fraud_rate_by_card', json_array(card_brand, card_type)::VARCHAR, is_fraud
        FROM pairs JOIN cards ON cards.id = card_id
    UNION ALL SELECT 'fraud_rate_by_state', merchant_state, is_fraud FROM pairs WHERE merchant_state IS NOT NULL
    UNION ALL SELECT 'fraud_rate_by_hour', hour(date)::VARCHAR, is_fraud FROM pairs
    UNION ALL SELECT 'amount_stats_by_label', is_fraud::VARCHAR, is_fraud FROM pairs
    UNION ALL SELECT 'monthly_fraud_trend', strftime(date, '%Y-%m'), is_fraud FROM pairs
),
report_rows AS (
    SELECT
        name,
        name IN ('fraud_rate_by_category', 'fraud_rate_by_state') AS is_ranking,
        count(*) AS total_txns,
        count(*) FILTER (is_fraud) AS fraud_txns,
        ((2000000 * fraud_txns + total_txns) // (2 * nullif(total_txns, 0))) / 10000 AS fraud_rate_pct
    FROM members
    GROUP BY name, label
    HAVING NOT is_ranking OR total_txns >= 1000
    QUALIFY NOT is_ranking
        OR row_number() OVER (PARTITION BY name ORDER BY fraud_rate_pct DESC, label NULLS FIRST) <= 20
)
SELECT report, CASE WHEN report = 'overall_fraud_rate' THEN 1 ELSE count(name) END AS row_count,
    coalesce(sum(total_txns), 0)::BIGINT AS total_txns, coalesce(sum(fraud_txns), 0)::BIGINT AS fraud_txns
FROM unnest([
    'overall_fraud_rate', 'fraud_rate_by_category', 'fraud_rate_by_card', 'fraud_rate_by_state',
    'fraud_rate_by_hour', 'amount_stats_by_label', 'monthly_fraud_trend'
]) AS expected (report)
LEFT JOIN report_rows ON name = report
GROUP BY report
