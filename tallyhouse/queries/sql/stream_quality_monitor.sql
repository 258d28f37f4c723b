SELECT landed_at::DATE AS landed_date, count(*) AS row_count, count(*) - count(tx_id) AS missing_id,
       count(*) - count(tx_time) AS missing_time, count(*) - count(amount) AS missing_amount,
       count(amount) - count(*) FILTER (abs(number) <= 1000000) AS bad_amount,
       count(*) FILTER (currency NOT IN ('USD', 'EUR', 'GBP')) AS bad_currency,
       count(*) FILTER (NOT regexp_full_match(mcc, '[0-9]{4}')) AS bad_mcc,
       missing_id + missing_time + missing_amount + bad_amount + bad_currency + bad_mcc = 0 AS success
FROM ${typed_feed}
GROUP BY landed_date
