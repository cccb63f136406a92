WITH k AS (
    SELECT month, dept_id, ledger_acct, spend_category, revenue_category, count(*) AS n_rows,
        list_sort(list(DISTINCT source_file)) AS files, sum(actual) AS actual,
        min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
    FROM ledger_lines GROUP BY ALL HAVING count(*) >= 2
), d AS (
    SELECT month, dept_id, ledger_acct, spend_category, revenue_category, count(*) AS n_distinct
    FROM (SELECT DISTINCT * FROM ledger_lines) GROUP BY ALL
)
SELECT k.month, k.dept_id, k.ledger_acct, k.spend_category, k.revenue_category, k.n_rows, k.n_rows - d.n_distinct AS n_exact,
    k.files, k.actual, k.first_loaded_at, k.last_loaded_at
FROM k JOIN d ON k.month IS NOT DISTINCT FROM d.month AND k.dept_id IS NOT DISTINCT FROM d.dept_id
    AND k.ledger_acct IS NOT DISTINCT FROM d.ledger_acct AND k.spend_category IS NOT DISTINCT FROM d.spend_category
    AND k.revenue_category IS NOT DISTINCT FROM d.revenue_category
