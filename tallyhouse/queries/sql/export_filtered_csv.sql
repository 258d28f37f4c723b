SELECT * FROM ledger
WHERE tx_time::DATE BETWEEN '2024-03-01' AND '2025-02-28' AND category = 'grocery'
  AND amount BETWEEN 10 AND 1000
