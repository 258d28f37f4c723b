WITH ledger AS (SELECT * REPLACE ('all' AS account_id) FROM ledger)
SELECT * EXCLUDE (account_id) FROM ${spending_insights}
