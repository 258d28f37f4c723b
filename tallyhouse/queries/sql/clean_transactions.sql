SELECT tx_id, tx_time, amount, currency, merchant,
       regexp_replace(lower(merchant), '[^a-z0-9 ]', '', 'g') AS normalized_merchant, mcc, account_id
FROM ${valid_feed}
QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY tx_time, row_id) = 1
