-- Each account's total on every date from its first to its last.
WITH days AS ${account_days},
calendar AS (
    SELECT account_id, unnest(generate_series(min(tx_date), max(tx_date), INTERVAL 1 DAY))::DATE AS tx_date
    FROM days
    GROUP BY account_id
)
SELECT account_id, tx_date, coalesce(total, 0) AS total
FROM calendar LEFT JOIN days USING (account_id, tx_date)
