WITH feed AS ${latest_feed}
SELECT tx_id, tx_time, amount, currency, merchant, mcc, account_id, category, 'unchanged' AS change_type
FROM ledger ANTI JOIN feed USING (tx_id)
UNION ALL
SELECT feed.* EXCLUDE (row_id), old.category,
       CASE WHEN old.tx_id IS NULL THEN 'inserted'
            WHEN (feed.tx_time, feed.amount, feed.currency, feed.merchant, feed.mcc, feed.account_id)
                 IS DISTINCT FROM
                 (old.tx_time, old.amount, old.currency, old.merchant, old.mcc, old.account_id) THEN 'updated'
            ELSE 'unchanged' END
FROM feed LEFT JOIN ledger AS old ON old.tx_id = feed.tx_id
