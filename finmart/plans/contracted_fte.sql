WITH RECURSIVE e AS (
    SELECT DISTINCT parent, child FROM dept_groups WHERE parent IS NOT NULL AND child IS NOT NULL
), reach(group_id, node, depth) AS (
    SELECT parent, child, 1 FROM e
    UNION ALL
    SELECT r.group_id, e.child, r.depth + 1 FROM reach r JOIN e ON r.node = e.parent WHERE r.depth < 64
), members AS (
    SELECT group_id, node AS dept_id, CAST(min(depth) AS INTEGER) AS depth
    FROM reach WHERE node NOT IN (SELECT parent FROM e) GROUP BY group_id, node
), grps AS (SELECT DISTINCT parent AS group_id FROM e), c AS (
    SELECT m.group_id, sum(CASE WHEN year = 2024 THEN hrs END) AS cur, sum(CASE WHEN year = 2023 THEN hrs END) AS pri
    FROM contract_hours x JOIN members m ON x.dept_id = m.dept_id GROUP BY 1
)
SELECT g.group_id, coalesce(cur, 0) AS contracted_hours,
    coalesce(cur, 0) / (2080 * (dayofyear(DATE '2024-11-30') / 366.0)) AS contracted_fte,
    coalesce(pri, 0) AS prior_year_contracted_hours, coalesce(pri, 0) / 2088.0 AS prior_year_contracted_fte,
    'Nov 2024' AS contracted_hours_month, '2023' AS prior_year_for_contracted_hours
FROM grps g LEFT JOIN c USING (group_id)
