SELECT account_id, count(*) AS transaction_count, sum(amount)::DECIMAL(25, 2) AS total_amount,
       max(tx_time) AS last_time
FROM ${latest_feed}
WHERE account_id IS NOT NULL
GROUP BY account_id
