WITH running AS (
    SELECT account_id, date_trunc('month', tx_date)::DATE AS month_start,
           (coalesce(monthly_budget, 2000) * coalesce(alert_threshold, 80) * 0.01)::DECIMAL(25, 4) AS alert_limit,
           tx_id, tx_time, (sum(amount) OVER (month ORDER BY tx_time, tx_id))::DECIMAL(25, 2) AS spend_at_alert,
           (sum(amount) OVER month)::DECIMAL(25, 2) AS month_spend
    FROM ${account_rows} LEFT JOIN budgets USING (account_id)
    WHERE coalesce(monthly_budget, 2000) > 0
    WINDOW month AS (PARTITION BY account_id, date_trunc('month', tx_date))
)
SELECT * FROM running
WHERE spend_at_alert > alert_limit
QUALIFY row_number() OVER (PARTITION BY account_id, month_start ORDER BY tx_time, tx_id) = 1
