SELECT date_trunc('week', tx_date)::DATE AS week_start, count(*) AS weekly_transaction_count,
       sum(amount)::DECIMAL(25, 2) AS weekly_total, avg(amount) AS weekly_avg, max(amount) AS weekly_max,
       min(amount) AS weekly_min, stddev_samp(amount) AS weekly_std
FROM ${usable_rows}
GROUP BY ALL
