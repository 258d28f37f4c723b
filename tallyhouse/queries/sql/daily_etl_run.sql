WITH curated AS ${clean_transactions}
UNPIVOT (
    SELECT (SELECT count(*) FROM raw_transactions) AS processed,
           count(*) AS curated,
           (SELECT count(*) FROM (SELECT tx_id FROM ledger UNION SELECT tx_id FROM curated)) AS warehouse,
           count(DISTINCT tx_time::DATE) AS daily_spending,
           count(DISTINCT date_trunc('week', tx_time)) AS weekly_spending,
           count(DISTINCT date_trunc('month', tx_time)) AS monthly_spending,
           count(DISTINCT CASE WHEN mcc IN ('5411', '5912') THEN 'grocery'
                               WHEN mcc IN ('4121', '5812') THEN mcc ELSE 'other' END) AS category_analytics,
           count(*) AS transaction_features, count(*) AS predictions,
           -- The classifier and the detector need one row, and the regression needs two days.
           (CASE daily_spending WHEN 0 THEN 0 WHEN 1 THEN 2 ELSE 3 END)::BIGINT AS models
    FROM curated
) ON COLUMNS(*) INTO NAME output_name VALUE row_count
