SELECT id, card_id, date, count(*) OVER last_hour AS txns_1h, count(*) OVER last_day AS txns_24h,
    coalesce(sum(amount) OVER last_day, 0)::DOUBLE AS amount_24h,
    count(DISTINCT merchant_id) OVER last_day AS merchants_24h,
    (epoch_us(date) - lag(epoch_us(date)) OVER (PARTITION BY card_id ORDER BY date, id)) // 1000000
        AS seconds_since_previous
FROM txns
WHERE card_id IS NOT NULL AND date IS NOT NULL
WINDOW
    last_hour AS (PARTITION BY card_id ORDER BY epoch_us(date) RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW),
    last_day AS (PARTITION BY card_id ORDER BY epoch_us(date) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
