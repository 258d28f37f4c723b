SELECT DISTINCT row_id, tx_id, tx_time, amount, source_file,
       concat_ws(',',
           CASE WHEN tx_id IS NULL THEN 'tx_id_present' END,
           CASE WHEN typed_time IS NULL THEN 'time_readable' END,
           CASE WHEN number IS NULL THEN 'amount_readable' END,
           CASE WHEN abs(number) > 1000000 THEN 'amount_range' END,
           CASE WHEN currency NOT IN ('USD', 'EUR', 'GBP') THEN 'currency_known' END,
           CASE WHEN NOT regexp_full_match(mcc, '[0-9]{4}') THEN 'mcc_format' END) AS reasons
FROM ${typed_feed}
WHERE reasons != ''
