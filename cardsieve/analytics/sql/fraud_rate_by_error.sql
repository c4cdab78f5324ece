WITH listed AS (
    SELECT is_fraud,
        list_distinct(list_transform(string_split(errors, ','), lambda e: nullif(trim(e, ' '), ''))) AS error_names
    FROM pairs
)
SELECT
    error_name,
    count(*) AS total_txns,
    count(*) FILTER (is_fraud) AS fraud_txns,
    ((2000000 * fraud_txns + total_txns) // (2 * nullif(total_txns, 0))) / 10000 AS fraud_rate_pct
FROM (SELECT is_fraud, unnest(CASE WHEN len(error_names) > 0 THEN error_names ELSE [NULL] END) AS error_name FROM listed)
GROUP BY error_name
