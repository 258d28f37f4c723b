SELECT account_id, count(*)::INT AS months_seen, first(month ORDER BY mean DESC, month)::INT AS peak_month,
       first(month ORDER BY mean, month)::INT AS low_month,
       CASE WHEN avg(mean) > 0 THEN 100 * (max(mean) - min(mean)) / avg(mean) END AS seasonal_variation
FROM (
    SELECT account_id, month(tx_date) AS month, sum(amount * 100)::HUGEINT / count(*) AS mean
    FROM ${account_rows}
    GROUP BY ALL
)
GROUP BY account_id
