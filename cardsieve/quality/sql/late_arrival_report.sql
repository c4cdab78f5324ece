SELECT date_trunc('month', date)::DATE AS month, count(*) AS txns, count(*) FILTER (days > 1) AS late_txns,
    max(days)::INTEGER AS max_lag_days
FROM (SELECT date, max(date::DATE) OVER (ORDER BY id) - date::DATE AS days FROM txns WHERE date IS NOT NULL)
GROUP BY 1
