SELECT tx_id, tx_time, amount, hour(tx_time)::INT AS hour_of_day, dayofweek(tx_time)::INT AS day_of_week,
       month(tx_time)::INT AS month_no, day(tx_time)::INT AS day_of_month,
       CASE WHEN amount > -1 THEN ln(1 + amount) END AS log_amount,
       amount / nullif(lag(amount) OVER in_order, 0) AS amount_ratio,
       (amount - lag(amount) OVER in_order)::DECIMAL(16, 2) AS amount_diff,
       row_number() OVER (PARTITION BY tx_date ORDER BY tx_time, tx_id) AS daily_transaction_rank
FROM ${usable_rows}
WINDOW in_order AS (ORDER BY tx_time, tx_id)
