SELECT category, count(*) AS transaction_count, sum(amount)::DECIMAL(25, 2) AS total_amount,
       abs(total_amount) AS abs_total, min(amount) AS min_amount, max(amount) AS max_amount,
       avg(amount) AS mean_amount, median(amount::DOUBLE) AS median_amount, stddev_samp(amount) AS std_amount,
       count(DISTINCT merchant) AS merchant_count,
       row_number() OVER (ORDER BY total_amount DESC, category)::INT AS rank_by_total,
       row_number() OVER (ORDER BY transaction_count DESC, category)::INT AS rank_by_count
FROM ledger
WHERE category IS NOT NULL AND amount IS NOT NULL
GROUP BY category
