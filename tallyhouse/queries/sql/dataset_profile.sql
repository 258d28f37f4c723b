WITH numbers AS (
    SELECT tx_time, 1 AS one, unnest(['amount', 'normalized_amount', 'mcc']) AS column_name,
           unnest([amount::DOUBLE, normalized_amount::DOUBLE,
                   try_cast(regexp_extract(mcc, '^[0-9]{1,9}$') AS DOUBLE)]) AS value
    FROM ledger
)
SELECT column_name, count(one) - count(value) AS null_count, avg(value) AS mean_value,
       stddev_samp(value) AS std_value, min(value) AS min_value, max(value) AS max_value,
       count(one) AS n_rows, 15 AS n_columns, min(tx_time) AS first_time, max(tx_time) AS last_time,
       ((epoch_us(last_time) - epoch_us(first_time)) // 86400000000)::INT AS span_days
FROM unnest(['amount', 'normalized_amount', 'mcc']) AS names(column_name) LEFT JOIN numbers USING (column_name)
GROUP BY column_name
