-- The curated zone without its learned category, which SQL cannot state.
SELECT *,
       CASE WHEN mcc IN ('5411', '5422', '5451') THEN 'Groceries'
            WHEN mcc IN ('5812', '5813', '5814') THEN 'Dining'
            WHEN mcc IN ('4111', '4121', '4131') THEN 'Transportation'
            ELSE 'Other' END AS rule_category,
       count(*) OVER (
           PARTITION BY normalized_merchant, amount ORDER BY tx_time
           RANGE BETWEEN INTERVAL 720 HOURS PRECEDING AND INTERVAL 720 HOURS FOLLOWING
       ) AS transaction_count,
       transaction_count >= 2 AS is_recurring, year(tx_time)::INT AS tx_year, month(tx_time)::INT AS tx_month
FROM ${clean_transactions}
