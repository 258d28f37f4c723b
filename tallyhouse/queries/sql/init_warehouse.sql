SELECT tx_id, tx_time, amount, currency, merchant, mcc, account_id,
       'Sample City' AS city, 'CA' AS state, 'online' AS channel, coalesce(category, 'other') AS category,
       'general' AS subcategory, false AS is_recurring, amount AS normalized_amount
FROM ${clean_transactions} LEFT JOIN merchant_categories USING (merchant)
WHERE (length(tx_id) > 50 OR length(account_id) > 50 OR length(currency) > 3 OR length(merchant) > 255
       OR length(mcc) > 4) IS NOT TRUE
