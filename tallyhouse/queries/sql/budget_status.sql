WITH spending AS (
    SELECT account_id, sum(amount) FILTER (tx_time::DATE BETWEEN '2025-03-01' AND '2025-03-20') AS spent
    FROM ledger
    WHERE account_id IS NOT NULL
    GROUP BY account_id
),
accounts AS (
    SELECT account_id, coalesce(monthly_budget, 2000)::DECIMAL(15, 2) AS monthly_budget,
           coalesce(spent, 0)::DECIMAL(25, 2) AS monthly_spend
    FROM spending FULL JOIN budgets USING (account_id)
)
SELECT *, monthly_spend / 20 * 31 AS projected_monthly,
       if(monthly_budget > 0, 100 * monthly_spend / monthly_budget, 0) AS used_pct,
       if(monthly_budget > 0, 155 * monthly_spend / monthly_budget, 0) AS projected_pct,
       (monthly_budget - monthly_spend)::DECIMAL(26, 2) AS remaining
FROM accounts
