WITH compared AS (
    SELECT coalesce(l.tx_id, r.tx_id) AS tx_id, count(l.tx_id) AS matches, count(r.present) AS replica_rows,
           any_value(concat_ws(',',
               CASE WHEN l.tx_time IS DISTINCT FROM r.tx_time THEN 'tx_time' END,
               CASE WHEN (l.amount IS NULL) != (r.amount IS NULL) OR abs(l.amount - r.amount) >= 0.005
                    THEN 'amount' END,
               CASE WHEN l.currency IS DISTINCT FROM r.currency THEN 'currency' END,
               CASE WHEN l.merchant IS DISTINCT FROM r.merchant THEN 'merchant' END,
               CASE WHEN l.mcc IS DISTINCT FROM r.mcc THEN 'mcc' END,
               CASE WHEN l.account_id IS DISTINCT FROM r.account_id THEN 'account_id' END,
               CASE WHEN l.category IS DISTINCT FROM r.category THEN 'category' END)) AS differences
    FROM ledger AS l FULL JOIN (SELECT *, true AS present FROM ledger_replica) AS r ON l.tx_id = r.tx_id
    GROUP BY 1
)
SELECT tx_id,
       CASE WHEN matches = 0 THEN 'extra' WHEN replica_rows = 0 THEN 'missing'
            WHEN replica_rows > 1 THEN 'repeated' WHEN differences != '' THEN 'changed' END AS status,
       replica_rows, CASE WHEN status = 'changed' THEN differences END AS changed_columns
FROM compared
WHERE status IS NOT NULL
