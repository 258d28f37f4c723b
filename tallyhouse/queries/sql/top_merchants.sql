SELECT account_id,
       row_number() OVER (PARTITION BY account_id ORDER BY sum(amount) DESC, merchant)::INT AS spend_rank,
       merchant, sum(amount)::DECIMAL(25, 2) AS total_amount, count(*) AS transaction_count
FROM ledger
WHERE account_id IS NOT NULL AND merchant IS NOT NULL AND amount IS NOT NULL
GROUP BY account_id, merchant
QUALIFY spend_rank <= 10
