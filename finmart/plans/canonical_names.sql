WITH ids AS (
    SELECT dept_id FROM ledger_lines UNION SELECT dept_id FROM pay_period_hours UNION SELECT dept_id FROM stat_volumes
    UNION SELECT dept_id FROM stat_uos UNION SELECT dept_id FROM dept_budgets UNION SELECT dept_id FROM contract_hours
    UNION SELECT dept_id FROM fte_requests
)
SELECT i.dept_id, d.dept_name, coalesce(d.dept_name, 'Unknown Department ' || i.dept_id) AS display_name
FROM ids i LEFT JOIN departments d ON i.dept_id = d.dept_id WHERE i.dept_id IS NOT NULL
