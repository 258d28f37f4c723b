SELECT unnest(['daily_spending', 'weekly_spending', 'monthly_spending', 'category_analytics',
               'transaction_features']) AS view_name,
       unnest([count(DISTINCT tx_date), count(DISTINCT date_trunc('week', tx_date)),
               count(DISTINCT date_trunc('month', tx_date)), count(DISTINCT label), count(*)]) AS row_count,
       count(*) AS transaction_count, coalesce(sum(amount), 0)::DECIMAL(25, 2) AS total_amount
FROM ${usable_rows}
