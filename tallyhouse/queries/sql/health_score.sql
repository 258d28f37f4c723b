SELECT account_id,
       greatest(0, 100 - 50 * volatility) AS consistency,
       greatest(0, 100 - 200 * coalesce(concentration, 0.5)) AS diversification,
       greatest(0, 100 - abs(weekend_premium) / 2) AS weekend_control,
       if(median_transaction > 0, greatest(0, 100 - 50 * abs(avg_transaction / median_transaction - 1.5)), 50)
           AS transaction_balance,
       (consistency + diversification + weekend_control + transaction_balance) / 4 AS health_score
FROM ${spending_insights}
