WITH stores AS (
    SELECT 'warehouse' AS store_name, tx_id, tx_time, 1 AS one FROM ledger
    UNION ALL
    SELECT 'analytics', tx_id, tx_time, 1 FROM ledger_replica
)
SELECT store_name, count(one) AS row_count, count(DISTINCT tx_id) AS distinct_ids,
       min(tx_time) AS first_time, max(tx_time) AS last_time,
       coalesce(array_to_string(
           (list(tx_id ORDER BY tx_time DESC, tx_id) FILTER (tx_id IS NOT NULL AND tx_time IS NOT NULL))[:5], ','
       ), '') AS newest_ids,
       min(row_count) OVER () = max(row_count) OVER () AS in_sync
FROM unnest(['warehouse', 'analytics']) AS names(store_name) LEFT JOIN stores USING (store_name)
GROUP BY store_name
