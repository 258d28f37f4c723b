WITH amounts AS (
    SELECT account_id, avg(is_large::INT) AS large_ratio,
           avg(amount) FILTER (isodow(tx_date) <= 5) AS weekday
    FROM (
        SELECT *, amount * count(*) OVER account > 3 * sum(amount) OVER account AS is_large
        FROM ${account_rows}
        WINDOW account AS (PARTITION BY account_id)
    )
    GROUP BY account_id
),
days AS (
    SELECT account_id, if(avg(total) > 0, coalesce(stddev_samp(total) / avg(total), 0), 0) AS daily_volatility
    FROM ${account_days}
    GROUP BY account_id
),
figures AS (
    SELECT account_id, daily_volatility, large_ratio, coalesce(concentration, 0) AS concentration,
           CASE WHEN weekday > 0 THEN greatest(0, weekend_premium) END AS weekend_excess
    FROM ${spending_insights} JOIN amounts USING (account_id) JOIN days USING (account_id)
)
SELECT *, list_avg([least(100, 100 * daily_volatility), 100 * large_ratio, 100 * concentration, weekend_excess])
              AS risk_score
FROM figures
