-- The spending report without its text.
WITH used AS ${account_rows},
dates AS (SELECT account_id, min(tx_date) AS first_date, max(tx_date) AS last_date FROM used GROUP BY ALL),
merchants AS (
    SELECT account_id, first(merchant ORDER BY spent DESC, merchant) AS top_merchant
    FROM (SELECT account_id, merchant, sum(amount) AS spent FROM used WHERE merchant IS NOT NULL GROUP BY ALL)
    GROUP BY account_id
)
SELECT account_id, total_amount, transaction_count, top_category, top_merchant, first_date, last_date,
       weekend_premium > 50 AS reduce_weekend, coalesce(top_category_pct > 40, false) AS diversify,
       volatility > 1 AS steady_spending
FROM ${spending_insights} JOIN dates USING (account_id) LEFT JOIN merchants USING (account_id)
