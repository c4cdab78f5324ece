SELECT * REPLACE (amount::DOUBLE AS amount), date::DATE AS txn_date FROM txn_rows
