WITH transactions AS (
    SELECT account_id,
           abs(amount - avg(amount) OVER account) > 2.5 * nullif(stddev_samp(amount) OVER account, 0) AS unusual
    FROM ${account_rows}
    WINDOW account AS (PARTITION BY account_id)
),
days AS (
    SELECT account_id,
           abs(total - avg(total) OVER account) > 2.5 * nullif(stddev_samp(total) OVER account, 0) AS unusual
    FROM ${account_days}
    WINDOW account AS (PARTITION BY account_id)
)
SELECT *
FROM (
    SELECT account_id, count(*) AS transaction_count, count(*) FILTER (unusual) AS anomaly_count,
           100 * anomaly_count / transaction_count AS anomaly_rate_pct
    FROM transactions
    GROUP BY account_id
) JOIN (
    SELECT account_id, count(*)::INT AS active_days, (count(*) FILTER (unusual))::INT AS anomalous_days
    FROM days
    GROUP BY account_id
) USING (account_id)
