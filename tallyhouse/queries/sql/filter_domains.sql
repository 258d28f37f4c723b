WITH choices AS (
    SELECT 0 AS choice_no, 'All' AS category
    UNION ALL
    SELECT row_number() OVER (ORDER BY category)::INT, category
    FROM (SELECT DISTINCT category FROM ledger WHERE category IS NOT NULL)
)
SELECT *
FROM choices, (
    SELECT min(tx_time)::DATE AS min_date, max(tx_time)::DATE AS max_date,
           min(amount) AS min_amount, max(amount) AS max_amount
    FROM ledger
)
