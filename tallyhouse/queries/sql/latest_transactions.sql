SELECT account_id,
       row_number() OVER (PARTITION BY account_id ORDER BY tx_time DESC, tx_id)::INT AS recency_rank,
       tx_id, tx_time, merchant, amount, category
FROM ledger
WHERE account_id IS NOT NULL AND tx_time IS NOT NULL
QUALIFY recency_rank <= 10
