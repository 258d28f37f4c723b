-- Ledger rows with a time and an amount.
SELECT *, tx_time::DATE AS tx_date
FROM ${labelled_ledger}
WHERE tx_time IS NOT NULL AND amount IS NOT NULL
