SELECT tx_id, tx_time, try_cast(amount AS DECIMAL(10, 2)) AS amount, coalesce(currency, 'USD') AS currency,
       merchant, try_cast(regexp_extract(mcc, '^[0-9]{1,9}$') AS INT) AS mcc, account_id, false AS is_recurring
FROM ${clean_transactions}
WHERE length(merchant) <= 255 AND abs(amount) < 100000000
  AND (length(tx_id) > 255 OR length(account_id) > 255 OR length(currency) > 3) IS NOT TRUE
