WITH used AS ${account_rows},
amounts AS (
    SELECT account_id, sum(amount) AS total, count(*) AS n, avg(amount) AS mean,
           median(amount::DOUBLE) AS middle, stddev_samp(amount) AS std,
           avg(amount) FILTER (isodow(tx_date) > 5) AS weekend,
           avg(amount) FILTER (isodow(tx_date) <= 5) AS weekday
    FROM used
    GROUP BY account_id
),
days AS (
    SELECT account_id, count(*) AS days, first(tx_date ORDER BY total DESC, tx_date) AS max_day,
           max(total) AS highest, first(tx_date ORDER BY total, tx_date) AS min_day, min(total) AS lowest
    FROM ${account_days}
    GROUP BY account_id
),
categories AS (
    SELECT account_id, first(category ORDER BY spent DESC, category) AS top_category, max(spent) AS top_spent,
           sum(spent::DOUBLE ** 2) AS squares
    FROM (SELECT account_id, category, sum(amount) AS spent FROM used WHERE category IS NOT NULL GROUP BY ALL)
    GROUP BY account_id
)
SELECT account_id, total::DECIMAL(25, 2) AS total_amount, n AS transaction_count, mean AS avg_transaction,
       middle AS median_transaction, std AS std_dev, days::INT AS active_days, total / days AS avg_daily,
       n / days AS transactions_per_day, if(mean > 0, coalesce(std / mean, 0), 0) AS volatility,
       max_day, highest::DECIMAL(25, 2) AS max_day_amount, min_day, lowest::DECIMAL(25, 2) AS min_day_amount,
       coalesce(100 * (weekend - weekday) / nullif(weekday, 0), 0) AS weekend_premium, top_category,
       100 * top_spent / nullif(total, 0) AS top_category_pct, squares / nullif(total, 0) ** 2 AS concentration
FROM amounts JOIN days USING (account_id) LEFT JOIN categories USING (account_id)
