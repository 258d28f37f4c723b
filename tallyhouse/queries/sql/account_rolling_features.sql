SELECT tx_id, account_id, CASE WHEN amount > -1 THEN ln(1 + amount) END AS log_amount,
       count(*) OVER week AS rows_7d, avg(amount) OVER week AS rolling_avg_7d,
       count(category) OVER (PARTITION BY category) AS category_frequency
FROM ${account_rows}
WINDOW week AS (PARTITION BY account_id ORDER BY epoch_us(tx_time) RANGE 604799999999 PRECEDING)
