WITH days AS (
    SELECT tx_date, amount_sum AS total_amount, amount_count AS transaction_count, unique_merchants,
           coalesce((amount_sum - avg(amount_sum) OVER ()) / nullif(stddev_samp(amount_sum) OVER (), 0), 0)
               AS z_score,
           abs(z_score) > 2.5 AS is_anomaly
    FROM ${daily_features}
)
SELECT *,
       CASE WHEN is_anomaly THEN row_number() OVER (ORDER BY abs(z_score) DESC, tx_date)::INT END AS anomaly_rank,
       100 * avg(is_anomaly::INT) OVER () AS anomaly_rate_pct, avg(abs(z_score)) OVER () AS mean_score
FROM days
