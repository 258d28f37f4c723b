WITH totals AS (
    SELECT category, count(*) AS n, sum(amount) AS spent, sum(sum(amount)) OVER () AS all_spent
    FROM ledger
    WHERE amount IS NOT NULL
    GROUP BY category
)
SELECT category, row_number() OVER (ORDER BY spent DESC, category)::INT AS spend_rank,
       n AS transaction_count, spent::DECIMAL(25, 2) AS total_amount,
       10000 * spent / nullif(100 * all_spent, 0) AS share_pct,
       CASE WHEN share_pct > 30 THEN 'red' WHEN share_pct > 20 THEN 'amber' ELSE 'green' END AS band
FROM totals
WHERE category IS NOT NULL
QUALIFY spend_rank <= 5
