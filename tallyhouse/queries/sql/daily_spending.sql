SELECT tx_date AS transaction_date, sum(amount)::DECIMAL(25, 2) AS daily_total, count(*) AS transaction_count,
       avg(amount) AS avg_transaction, max(amount) AS max_transaction, min(amount) AS min_transaction,
       stddev_samp(amount) AS std_transaction
FROM ${usable_rows}
GROUP BY ALL
