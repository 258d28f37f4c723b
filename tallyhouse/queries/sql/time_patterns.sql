SELECT pattern, slot::INT AS slot, CASE WHEN pattern = 'weekday' THEN dayname(tx_time) END AS day_name,
       count(*) AS transaction_count, sum(amount)::DECIMAL(25, 2) AS total_amount, avg(amount) AS avg_amount
FROM (
    SELECT *, unnest(['weekday', 'hour', 'month']) AS pattern,
           unnest([isodow(tx_time) - 1, hour(tx_time), month(tx_time)]) AS slot
    FROM ${usable_rows}
)
GROUP BY ALL
