WITH series AS (
    SELECT account_id, min(tx_date) AS first_date, max(tx_date) AS last_date, (count(*) - 1)::INT AS span_days,
           count(*)::INT AS data_points, avg(total) AS mean_value, stddev_samp(total) AS std_value,
           min(total)::DECIMAL(25, 2) AS min_value, max(total)::DECIMAL(25, 2) AS max_value
    FROM ${account_calendar}
    GROUP BY account_id
),
recent AS (
    SELECT account_id,
           sum(if(tx_time >= latest - INTERVAL 14 DAYS, amount, 0))::DECIMAL(25, 2) AS total_14d,
           sum(if(tx_time >= latest - INTERVAL 30 DAYS, amount, 0))::DECIMAL(25, 2) AS total_30d
    FROM (SELECT *, max(tx_time) OVER () AS latest FROM ${account_rows})
    GROUP BY account_id
)
SELECT * FROM series JOIN recent USING (account_id)
