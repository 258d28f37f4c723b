-- The ledger with the label of each row's code and its normalized merchant.
SELECT *,
       CASE WHEN mcc IN ('5411', '5912') THEN 'grocery'
            WHEN mcc = '4121' THEN 'transport'
            WHEN mcc = '5812' THEN 'restaurant'
            ELSE 'other' END AS label,
       regexp_replace(lower(merchant), '[^a-z0-9 ]', '', 'g') AS normalized_merchant
FROM ledger
