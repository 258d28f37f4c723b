WITH labelled AS (
    SELECT tx_date, amount, unnest(['total', 'category', 'merchant', 'day', 'month']) AS panel,
           unnest(['all', category, merchant, tx_date::VARCHAR, strftime(tx_date, '%Y-%m')]) AS label
    FROM ${usable_rows}
    WHERE year(tx_date) = 2024 AND amount BETWEEN 5 AND 500
    UNION ALL
    SELECT NULL, NULL, 'total', 'all'
)
SELECT panel, label, count(amount) AS transaction_count,
       coalesce(sum(amount), 0)::DECIMAL(25, 2) AS total_amount, coalesce(avg(amount), 0) AS avg_transaction,
       coalesce(sum(amount) / count(DISTINCT tx_date), 0) AS avg_daily
FROM labelled
WHERE label IS NOT NULL
GROUP BY panel, label
QUALIFY panel != 'merchant' OR row_number() OVER (PARTITION BY panel ORDER BY total_amount DESC, label) <= 10
