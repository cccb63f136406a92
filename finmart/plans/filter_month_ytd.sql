SELECT *, month = DATE '2024-06-01' AS in_month FROM ledger_lines
WHERE month BETWEEN DATE '2024-01-01' AND DATE '2024-06-01'
