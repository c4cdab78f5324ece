WITH days AS (
    SELECT date::DATE AS day, count(*) AS n FROM txns WHERE date IS NOT NULL GROUP BY day
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS txn_date FROM days
), counted AS (
    SELECT txn_date,
        coalesce(max(n) FILTER (day = txn_date), 0) AS txns,
        list_avg((list(n ORDER BY day DESC) FILTER (day < txn_date))[:4]) AS expected_txns
    FROM calendar LEFT JOIN days ON day <= txn_date AND dayofweek(day) = dayofweek(txn_date)
    GROUP BY txn_date
)
SELECT *, (txns < least(expected_txns / 2, expected_txns - 3 * sqrt(expected_txns))) IS TRUE AS is_gap
FROM counted
