SELECT tx_id, amount, abs(amount) AS amount_abs, hour(tx_time)::INT AS hour_of_day,
       (isodow(tx_time) - 1)::INT AS day_of_week, day(tx_time)::INT AS day_of_month,
       month(tx_time)::INT AS month_no, (isodow(tx_time) > 5)::INT AS is_weekend, (amount < 0)::INT AS is_expense,
       avg(amount) OVER recent AS amount_7d_mean, coalesce(stddev_samp(amount) OVER recent, 0) AS amount_7d_std,
       max(amount) OVER recent AS amount_7d_max, min(amount) OVER recent AS amount_7d_min,
       count(merchant) OVER (PARTITION BY merchant) AS merchant_frequency,
       (label = 'grocery')::INT AS category_grocery, (label = 'transport')::INT AS category_transport,
       (label = 'restaurant')::INT AS category_restaurant, (label = 'other')::INT AS category_other
FROM ${usable_rows}
WINDOW recent AS (ORDER BY tx_time, tx_id ROWS 6 PRECEDING)
