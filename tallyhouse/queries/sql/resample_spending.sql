WITH periods AS (
    SELECT account_id, grain, date_trunc(grain, tx_date)::DATE AS period_start, amount
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM ${account_rows})
),
calendar AS (
    SELECT account_id, grain,
           unnest(generate_series(min(period_start), max(period_start), ('1 ' || grain)::INTERVAL))::DATE
               AS period_start
    FROM periods
    GROUP BY account_id, grain
)
SELECT account_id, grain, period_start, coalesce(sum(amount), 0)::DECIMAL(25, 2) AS amount_sum,
       count(amount) AS amount_count, coalesce(avg(amount), 0) AS amount_mean
FROM calendar LEFT JOIN periods USING (account_id, grain, period_start)
GROUP BY ALL
