SELECT category, date_trunc('month', tx_time)::DATE AS month_start,
       sum(amount)::DECIMAL(25, 2) AS total_spending, count(*) AS transaction_count, avg(amount) AS avg_amount
FROM ledger
WHERE tx_time >= TIMESTAMP '2024-01-01'
GROUP BY ALL
