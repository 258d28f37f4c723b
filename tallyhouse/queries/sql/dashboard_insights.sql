WITH ledger AS (
    SELECT * REPLACE ('all' AS account_id) FROM ledger
    WHERE tx_time::DATE BETWEEN '2024-01-01' AND '2024-11-28' AND amount BETWEEN 5 AND 500
),
budget AS (
    SELECT account_id, sum(if(month(tx_time) = 11, amount, 0)) AS monthly_spend,
           monthly_spend / 28 * 30 AS projected_monthly, monthly_spend / 20 AS used_pct, 2000 - monthly_spend AS remaining
    FROM ledger GROUP BY account_id
),
periods AS (
    SELECT category, sum(if(month(tx_time) = 11, amount, 0)) AS current_amount,
           sum(if(month(tx_time) = 10, amount, 0)) AS previous_amount,
           count(*) FILTER (month(tx_time) = 11) AS current_transactions,
           count(*) FILTER (month(tx_time) = 10) AS previous_transactions,
           coalesce(avg(amount) FILTER (month(tx_time) = 11), 0) AS current_avg,
           coalesce(avg(amount) FILTER (month(tx_time) = 10), 0) AS previous_avg,
           100 * (current_amount / nullif(previous_amount, 0) - 1) AS amount_change_pct,
           100 * (current_transactions / nullif(previous_transactions, 0) - 1) AS transaction_change_pct
    FROM ledger WHERE category IS NOT NULL AND month(tx_time) >= 10 GROUP BY category
),
insights AS ${spending_insights},
alerts (label, alert_value) AS (
    SELECT 'budget_used', used_pct FROM budget WHERE used_pct > 80
    UNION ALL SELECT 'projected_overspend', projected_monthly / 20 FROM budget WHERE used_pct <= 80 AND projected_monthly > 2000
    UNION ALL SELECT 'weekend_premium', weekend_premium FROM insights WHERE weekend_premium > 50
    UNION ALL SELECT 'high_volatility', volatility FROM insights WHERE volatility > 1.5
),
panels (panel, label, figures, metrics) AS (
    SELECT 'account_anomaly_rates', 'all', to_json(rates),
           ['transaction_count', 'anomaly_count', 'anomaly_rate_pct', 'anomalous_days'] FROM ${account_anomaly_rates} rates
    UNION ALL SELECT 'account_seasonality', 'all', to_json(seasons), ['peak_month', 'low_month', 'seasonal_variation']
    FROM ${account_seasonality} seasons
    UNION ALL SELECT 'budget_status', 'all', to_json(budget), json_keys(to_json(budget))[2:] FROM budget
    UNION ALL SELECT 'period_comparison', category, to_json(periods), json_keys(to_json(periods))[2:] FROM periods
    UNION ALL SELECT 'category_growth', category, to_json(grown), ['growth'] FROM ${category_growth} grown
    UNION ALL SELECT 'account_recommendations', advice, to_json(told), ['advice_value'] FROM ${account_recommendations} told
    UNION ALL SELECT 'spending_alerts', label, to_json(alerts), ['alert_value'] FROM alerts
)
SELECT panel, label, metric, (figures ->> metric)::DOUBLE AS metric_value
FROM (SELECT *, unnest(metrics) AS metric FROM panels)
