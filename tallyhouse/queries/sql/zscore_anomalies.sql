SELECT *, row_number() OVER (ORDER BY tx_time DESC, tx_id) AS recency_rank
FROM (
    SELECT tx_id, tx_time, merchant, amount, category,
           (amount - avg(amount) OVER ()) / nullif(stddev_samp(amount) OVER (), 0) AS z_score
    FROM ${usable_rows}
)
WHERE abs(z_score) > 2.5
