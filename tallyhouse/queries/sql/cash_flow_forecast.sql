WITH recent AS (
    SELECT *, 30 - row_number() OVER (PARTITION BY account_id ORDER BY tx_date DESC) AS position
    FROM ${account_days}
    QUALIFY position >= 0
),
trends AS (
    SELECT account_id, max(tx_date) AS last_date, arg_max(total, tx_date) AS last_total,
           regr_slope(total, position) AS trend, 1.96 * stddev_pop(total) AS margin,
           unnest(range(1, 31))::INT AS ahead
    FROM recent
    GROUP BY account_id
    HAVING count(*) = 30
)
SELECT account_id, last_date + ahead AS forecast_date, trend, last_total + trend * ahead AS forecast_value,
       forecast_value - margin AS lower_bound, forecast_value + margin AS upper_bound
FROM trends
