WITH kept AS (
    SELECT *, prediction_timestamp::DATE AS run_date FROM stored_predictions
    WHERE transaction_id IS NOT NULL AND prediction_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_date, transaction_id ORDER BY prediction_timestamp DESC, id DESC) = 1
),
runs AS (
    SELECT run_date, count(*) AS prediction_count, count(tx_id) AS matched_count,
           avg((predicted_category IS NOT DISTINCT FROM CASE
               WHEN mcc IN ('5411', '5912') THEN 'grocery' WHEN mcc = '4121' THEN 'transport'
               WHEN mcc = '5812' THEN 'restaurant' ELSE 'other' END)::INT) FILTER (tx_id IS NOT NULL) AS accuracy,
           (epoch_us(max(prediction_timestamp)) - epoch_us(max(tx_time))) / 3.6e9 AS data_age_hours
    FROM kept LEFT JOIN ledger ON transaction_id = tx_id
    GROUP BY run_date
)
SELECT * EXCLUDE (data_age_hours), accuracy - lag(accuracy IGNORE NULLS) OVER (ORDER BY run_date) AS accuracy_drift,
       data_age_hours
FROM runs
