-- Usable ledger rows that belong to an account.
SELECT * FROM ${usable_rows} WHERE account_id IS NOT NULL
