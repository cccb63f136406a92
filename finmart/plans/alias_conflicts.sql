SELECT lower(alias) AS alias_key, count(DISTINCT dept_id) AS n_ids, list_sort(list(DISTINCT dept_id)) AS dept_ids
FROM dept_aliases GROUP BY 1 HAVING count(DISTINCT dept_id) >= 2
