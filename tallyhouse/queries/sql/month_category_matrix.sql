WITH cells AS (
    SELECT date_trunc('month', tx_date)::DATE AS month_start, category, sum(amount) AS total
    FROM ${usable_rows}
    WHERE category IS NOT NULL
    GROUP BY ALL
)
SELECT month_start, category, coalesce(total, 0)::DECIMAL(25, 2) AS total_amount
FROM (
    SELECT category, unnest((SELECT list(DISTINCT month_start) FROM cells)) AS month_start
    FROM (SELECT DISTINCT category FROM cells)
) LEFT JOIN cells USING (month_start, category)
