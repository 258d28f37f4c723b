WITH charges AS (
    SELECT *,
           count(*) OVER (
               charge RANGE BETWEEN INTERVAL 720 HOURS PRECEDING AND INTERVAL 720 HOURS FOLLOWING
           ) > 1 AS recurs,
           (epoch_us(tx_time) - lag(epoch_us(tx_time)) OVER charge) / 86400000000 AS gap_days
    FROM ${account_rows}
    WHERE merchant IS NOT NULL AND amount > 0
    WINDOW charge AS (PARTITION BY account_id, normalized_merchant, amount ORDER BY tx_time)
)
SELECT account_id, normalized_merchant, amount, count(*) AS charge_count,
       count(*) FILTER (recurs) AS recurring_count, sum(amount)::DECIMAL(25, 2) AS total_amount,
       min(tx_time) AS first_time, max(tx_time) AS last_time, median(gap_days) AS median_gap_days
FROM charges
GROUP BY account_id, normalized_merchant, amount
HAVING recurring_count > 0
