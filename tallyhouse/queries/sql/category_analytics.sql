SELECT label AS category, count(*) AS transaction_count, sum(amount)::DECIMAL(25, 2) AS total_spent,
       avg(amount) AS avg_amount, max(amount) AS max_amount, min(amount) AS min_amount
FROM ${usable_rows}
GROUP BY label
