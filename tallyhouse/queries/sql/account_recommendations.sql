SELECT account_id, 'high_risk' AS advice, 'warning' AS advice_type, 'high' AS priority,
       risk_score AS advice_value, NULL::VARCHAR AS categories
FROM ${risk_score}
WHERE risk_score > 70
UNION ALL
SELECT account_id, 'unusual_spending', 'info', 'medium', anomaly_rate_pct, NULL
FROM ${account_anomaly_rates}
WHERE anomaly_rate_pct > 5
UNION ALL
SELECT account_id, 'seasonal_pattern', 'info', 'low', seasonal_variation, NULL
FROM ${account_seasonality}
WHERE seasonal_variation > 50
UNION ALL
SELECT account_id, 'rapid_growth', 'warning', 'medium', count(*), string_agg(category, ', ' ORDER BY category)
FROM ${category_growth}
WHERE if(is_new, last_total > 0, sign(previous_total) * (last_total - 1.2 * previous_total) > 0)
GROUP BY account_id
