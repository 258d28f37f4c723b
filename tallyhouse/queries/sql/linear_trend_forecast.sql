WITH days AS (
    SELECT *, tx_date - min(tx_date) OVER account AS day_no
    FROM ${account_days}
    WINDOW account AS (PARTITION BY account_id)
    QUALIFY count(*) OVER account >= 7
),
lines AS (
    SELECT account_id, regr_intercept(total, day_no) AS intercept, regr_slope(total, day_no) AS slope,
           max(tx_date) AS last_date, max(day_no) AS last_day_no, unnest(range(1, 31))::INT AS ahead
    FROM days
    GROUP BY account_id
),
points AS (
    SELECT account_id, tx_date AS series_date, 'Historical' AS row_type, total::DOUBLE AS amount FROM days
    UNION ALL
    SELECT account_id, last_date + ahead, 'Predicted', greatest(0, intercept + slope * (last_day_no + ahead))
    FROM lines
)
SELECT points.*,
       if(past > 0, 100 * (avg(amount) FILTER (row_type = 'Predicted') OVER account - past) / past, 0)
           AS trend_change_pct
FROM points JOIN (SELECT account_id, avg(total) AS past FROM days GROUP BY ALL) USING (account_id)
WINDOW account AS (PARTITION BY account_id)
