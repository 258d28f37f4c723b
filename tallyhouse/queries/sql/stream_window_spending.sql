SELECT grain, date_trunc(grain, tx_date)::DATE AS window_start, count(*) AS transaction_count,
       sum(amount)::DECIMAL(25, 2) AS total_amount, avg(amount) AS avg_amount,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM (SELECT *, unnest(['day', 'week']) AS grain FROM ${usable_rows})
GROUP BY ALL
