SELECT merchant, sum(amount)::DECIMAL(25, 2) AS total_spent, count(*) AS transaction_count,
       avg(amount) AS avg_amount, stddev_samp(amount) AS amount_std,
       min(tx_time) AS first_visit, max(tx_time) AS last_visit,
       CASE WHEN avg_amount > 0 THEN 1 / (1 + amount_std / avg_amount) END AS spending_consistency,
       ((epoch_us(last_visit) - epoch_us(first_visit)) // 86400000000 + 1)::INT AS days_active,
       transaction_count / days_active AS frequency,
       row_number() OVER (ORDER BY total_spent DESC, merchant) AS spend_rank
FROM ${usable_rows}
WHERE merchant IS NOT NULL
GROUP BY merchant
