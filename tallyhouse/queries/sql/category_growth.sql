WITH used AS (
    SELECT *, date_trunc('month', tx_date)::DATE AS month FROM ${account_rows} WHERE category IS NOT NULL
),
months AS (
    SELECT account_id, max(month) AS last_month, list_reverse_sort(list(DISTINCT month))[2] AS previous_month
    FROM used
    GROUP BY account_id
)
SELECT account_id, category, last_month, previous_month,
       sum(if(month = last_month, amount, 0))::DECIMAL(25, 2) AS last_total,
       sum(if(month = previous_month, amount, 0))::DECIMAL(25, 2) AS previous_total,
       last_total / nullif(previous_total, 0) - 1 AS growth, previous_total = 0 AS is_new
FROM used JOIN months USING (account_id)
WHERE previous_month IS NOT NULL
GROUP BY account_id, category, last_month, previous_month
HAVING last_total != 0 OR previous_total != 0
