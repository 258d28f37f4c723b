WITH accounts AS (SELECT unnest(['acc_pool_01', 'acc_00000002', 'acc_00000007']) AS account),
transactions AS (
    SELECT tx_id, account_id FROM ledger UNION SELECT tx_id, account_id FROM ledger_replica
    UNION SELECT tx_id, account_id FROM raw_transactions
),
judged (table_name, erased) AS (
    SELECT 'ledger', account_id IN (FROM accounts) FROM ledger
    UNION ALL SELECT 'ledger_replica', account_id IN (FROM accounts) FROM ledger_replica
    UNION ALL SELECT 'raw_transactions', account_id IN (FROM accounts) FROM raw_transactions
    UNION ALL SELECT 'budgets', account_id IN (FROM accounts) FROM budgets
    UNION ALL SELECT 'model_runs', account_id IN (FROM accounts) FROM model_runs
    UNION ALL SELECT 'model_versions', account_id IN (FROM accounts) FROM model_versions
    UNION ALL SELECT 'stored_predictions',
        transaction_id IN (SELECT tx_id FROM transactions WHERE account_id IN (FROM accounts)) FROM stored_predictions
    UNION ALL SELECT 'forecast_points',
        run_id IN (SELECT run_id FROM model_runs WHERE account_id IN (FROM accounts)) FROM forecast_points
    UNION ALL SELECT 'evaluation_reports',
        EXISTS (FROM accounts WHERE starts_with(file_path, account || '/')) FROM evaluation_reports
    UNION ALL SELECT 'incoming_lines',
        list_has_any(split(replace(line_text, '"', ''), ','), (SELECT list(account) FROM accounts)) FROM incoming_lines
),
names AS (
    SELECT unnest(['ledger', 'ledger_replica', 'raw_transactions', 'budgets', 'model_runs', 'model_versions',
                   'stored_predictions', 'forecast_points', 'evaluation_reports', 'incoming_lines']) AS name
)
SELECT name AS table_name, count(table_name) AS rows_before, count(*) FILTER (erased) AS rows_erased,
       rows_before - rows_erased AS rows_after
FROM names LEFT JOIN judged ON name = table_name
GROUP BY name
