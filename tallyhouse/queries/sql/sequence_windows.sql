WITH scaled AS (
    SELECT account_id, tx_date,
           coalesce(
               (total - min(total) OVER account) / nullif(max(total) OVER account - min(total) OVER account, 0), 0
           ) AS value
    FROM ${account_calendar}
    WINDOW account AS (PARTITION BY account_id)
)
SELECT account_id, tx_date AS target_date,
       list(value) OVER (PARTITION BY account_id ORDER BY tx_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
           AS lookback,
       value AS target_value
FROM scaled
QUALIFY len(lookback) = 30
