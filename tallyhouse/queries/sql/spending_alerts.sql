WITH usage AS (
    SELECT account_id, used_pct, projected_pct, used_pct > coalesce(alert_threshold, 80) AS used_up
    FROM ${budget_status} LEFT JOIN budgets USING (account_id)
),
insights AS ${spending_insights}
SELECT account_id, 'budget_used' AS alert, 'danger' AS severity, used_pct AS alert_value FROM usage WHERE used_up
UNION ALL
SELECT account_id, 'projected_overspend', 'warning', projected_pct
FROM usage WHERE NOT used_up AND projected_pct > 100
UNION ALL
SELECT account_id, 'weekend_premium', 'warning', weekend_premium FROM insights WHERE weekend_premium > 50
UNION ALL
SELECT account_id, 'high_volatility', 'warning', volatility FROM insights WHERE volatility > 1.5
