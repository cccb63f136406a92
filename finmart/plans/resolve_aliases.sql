WITH a AS (SELECT lower(alias) AS k, min(dept_id) AS dept_id FROM dept_aliases GROUP BY 1 HAVING count(DISTINCT dept_id) = 1),
n AS (SELECT DISTINCT text AS name FROM sheet_cells WHERE starts_with(path, 'ledger/') AND col = 2 AND text IS NOT NULL)
SELECT n.name, a.dept_id FROM n JOIN a ON lower(n.name) = a.k
