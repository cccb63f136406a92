WITH monthly AS (
    SELECT month, dept_id, ledger_acct, spend_category, revenue_category,
        sum(actual) AS actual, sum(budget) AS budget, sum(actual_ytd) AS actual_ytd, sum(budget_ytd) AS budget_ytd
    FROM ledger_lines GROUP BY ALL
)
SELECT m.month, m.dept_id, m.ledger_acct, m.spend_category, m.revenue_category,
    m.actual_ytd, sum(p.actual) AS actual_posted, m.budget_ytd, sum(p.budget) AS budget_posted
FROM monthly m JOIN monthly p ON p.dept_id = m.dept_id AND p.ledger_acct = m.ledger_acct
    AND p.spend_category IS NOT DISTINCT FROM m.spend_category AND p.revenue_category IS NOT DISTINCT FROM m.revenue_category
    AND p.month BETWEEN date_trunc('year', m.month) AND m.month
GROUP BY ALL
HAVING m.actual_ytd <> sum(p.actual) OR m.budget_ytd <> sum(p.budget)
