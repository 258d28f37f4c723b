SELECT tx_id, normalized_merchant,
       count(*) OVER (
           PARTITION BY normalized_merchant, amount ORDER BY tx_time
           RANGE BETWEEN INTERVAL 720 HOURS PRECEDING AND INTERVAL 720 HOURS FOLLOWING
       ) AS transaction_count,
       transaction_count >= 2 AS is_recurring
FROM ${usable_rows}
