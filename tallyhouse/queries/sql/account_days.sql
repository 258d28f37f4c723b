-- Each account's total on the dates on which it has rows.
SELECT account_id, tx_date, sum(amount) AS total FROM ${account_rows} GROUP BY ALL
