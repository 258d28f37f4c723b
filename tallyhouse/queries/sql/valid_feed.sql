-- Feed rows with an id, a readable time and a readable amount.
SELECT row_id, tx_id, typed_time AS tx_time, typed_amount AS amount, currency, merchant, mcc, account_id
FROM ${typed_feed}
WHERE tx_id IS NOT NULL AND typed_time IS NOT NULL AND typed_amount IS NOT NULL
