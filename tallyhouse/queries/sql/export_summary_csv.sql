WITH used AS ${usable_rows},
figures AS (
    SELECT sum(amount) AS total, count(*) AS n, min(tx_date) AS first_date, max(tx_date) AS last_date,
           sign(total) * ((abs(total * 200)::HUGEINT + n) // (2 * n)) AS mean_cents
    FROM used
)
UNPIVOT (
    SELECT '$' || format('{:,.2f}', total::DOUBLE) AS "Total Spending",
           format('{:,}', n) AS "Total Transactions",
           '$' || format('{:,.2f}', mean_cents / 100) AS "Average Transaction",
           coalesce((SELECT category FROM used WHERE category IS NOT NULL
                     GROUP BY 1 ORDER BY sum(amount) DESC, 1 LIMIT 1), 'N/A') AS "Top Category",
           coalesce((SELECT merchant FROM used WHERE merchant IS NOT NULL
                     GROUP BY 1 ORDER BY sum(amount) DESC, 1 LIMIT 1), 'N/A') AS "Top Merchant",
           first_date || ' to ' || last_date AS "Date Range"
    FROM figures
    WHERE n > 0
) ON COLUMNS(*) INTO NAME metric VALUE metric_value
