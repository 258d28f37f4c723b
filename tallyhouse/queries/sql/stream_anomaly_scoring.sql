WITH baselines AS (
    SELECT account_id, avg(amount) AS mean, stddev_samp(amount) AS std
    FROM ledger
    GROUP BY account_id
    HAVING min(amount) < max(amount)
)
SELECT DISTINCT row_id, tx_id, account_id, typed_amount AS amount, (typed_amount - mean) / std AS z_score
FROM ${typed_feed} JOIN baselines USING (account_id)
WHERE abs(z_score) > 2.5
