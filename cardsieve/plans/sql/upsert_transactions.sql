SELECT * EXCLUDE (update_id, batch_no) REPLACE (amount::DOUBLE AS amount), batch_no AS last_batch_no
FROM (SELECT * FROM txns UNION ALL BY NAME SELECT * FROM update_rows)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_no DESC NULLS LAST, update_id DESC) = 1
