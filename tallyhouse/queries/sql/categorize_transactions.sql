SELECT tx_id,
       CASE WHEN mcc IN ('5411', '5422', '5451') THEN 'Groceries'
            WHEN mcc IN ('5812', '5813', '5814') THEN 'Dining'
            WHEN mcc IN ('4111', '4121', '4131') THEN 'Transportation'
            ELSE 'Other' END AS rule_category,
       label AS model_label,
       coalesce(listed.category, 'other') AS merchant_category
FROM ${labelled_ledger} LEFT JOIN merchant_categories AS listed USING (merchant)
