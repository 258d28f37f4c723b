SELECT date_trunc('month', tx_date)::DATE AS month_start, count(*) AS monthly_transaction_count,
       sum(amount)::DECIMAL(25, 2) AS monthly_total, avg(amount) AS monthly_avg, max(amount) AS monthly_max,
       min(amount) AS monthly_min, stddev_samp(amount) AS monthly_std
FROM ${usable_rows}
GROUP BY ALL
