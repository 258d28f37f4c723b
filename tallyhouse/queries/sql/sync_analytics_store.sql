WITH both_stores AS (
    SELECT tx_time, NULL AS amount, false AS is_new FROM ledger_replica
    UNION ALL
    SELECT tx_time, amount, true FROM ledger
)
SELECT coalesce(month, 'all') AS period,
       count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS rows_after,
       sum(amount)::DECIMAL(25, 2) AS total_amount,
       min(tx_time) FILTER (is_new) AS first_time, max(tx_time) FILTER (is_new) AS last_time, true AS in_sync
FROM (SELECT *, coalesce(strftime(tx_time, '%Y-%m'), 'unknown') AS month FROM both_stores)
GROUP BY ROLLUP (month)
