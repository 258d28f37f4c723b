SELECT tx_date, sum(amount)::DECIMAL(25, 2) AS daily_total,
       CASE WHEN row_number() OVER days >= 7 THEN avg(daily_total) OVER (days ROWS 6 PRECEDING) END AS avg_7,
       CASE WHEN row_number() OVER days >= 30 THEN avg(daily_total) OVER (days ROWS 29 PRECEDING) END AS avg_30
FROM ${usable_rows}
GROUP BY tx_date
WINDOW days AS (ORDER BY tx_date)
