SELECT account_id, category,
       sum(if(month(tx_date) = 3, amount, 0))::DECIMAL(25, 2) AS current_amount,
       sum(if(month(tx_date) = 2, amount, 0))::DECIMAL(25, 2) AS previous_amount,
       count(*) FILTER (month(tx_date) = 3) AS current_transactions,
       count(*) FILTER (month(tx_date) = 2) AS previous_transactions,
       coalesce(avg(amount) FILTER (month(tx_date) = 3), 0) AS current_avg,
       coalesce(avg(amount) FILTER (month(tx_date) = 2), 0) AS previous_avg,
       CASE WHEN previous_amount != 0 THEN 100 * (current_amount - previous_amount) / previous_amount
            WHEN current_amount = 0 THEN 0 END AS amount_change_pct,
       100 * (current_transactions - previous_transactions) / nullif(previous_transactions, 0)
           AS transaction_change_pct
FROM ${account_rows}
WHERE category IS NOT NULL AND tx_date BETWEEN '2025-02-01' AND '2025-03-20'
GROUP BY account_id, category
