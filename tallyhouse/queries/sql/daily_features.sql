SELECT tx_date, sum(amount)::DECIMAL(25, 2) AS amount_sum, -amount_sum AS net_outflow,
       sum(abs(amount))::DECIMAL(25, 2) AS amount_abs_sum, count(*) AS amount_count, avg(amount) AS amount_mean,
       coalesce(stddev_samp(amount), 0) AS amount_std, count(DISTINCT merchant) AS unique_merchants
FROM ${usable_rows}
GROUP BY tx_date
