WITH RECURSIVE e AS (
    SELECT DISTINCT parent, child FROM dept_groups WHERE parent IS NOT NULL AND child IS NOT NULL
), reach(group_id, node, depth) AS (
    SELECT parent, child, 1 FROM e
    UNION ALL
    SELECT r.group_id, e.child, r.depth + 1 FROM reach r JOIN e ON r.node = e.parent WHERE r.depth < 64
), members AS (
    SELECT group_id, node AS dept_id, CAST(min(depth) AS INTEGER) AS depth
    FROM reach WHERE node NOT IN (SELECT parent FROM e) GROUP BY group_id, node
), grps AS (SELECT DISTINCT parent AS group_id FROM e), w AS (
    SELECT m.group_id, max(CASE WHEN k = 'uos' THEN month END) AS w_uos, max(CASE WHEN k = 'volume' THEN month END) AS w_vol
    FROM (SELECT 'uos' AS k, dept_id, month FROM stat_uos UNION ALL SELECT 'volume', dept_id, month FROM stat_volumes) x
    JOIN members m ON x.dept_id = m.dept_id GROUP BY 1
), l AS (SELECT m.group_id, max(month) AS l_month FROM ledger_lines x JOIN members m ON x.dept_id = m.dept_id GROUP BY 1),
k AS (
    SELECT g.group_id, CASE WHEN l.l_month IS NULL THEN NULL
        WHEN coalesce(w.w_uos, w.w_vol) IS NULL THEN DATE '2024-12-01'
        ELSE least(coalesce(w.w_uos, w.w_vol), l.l_month) END AS kpi_month
    FROM grps g LEFT JOIN w USING (group_id) LEFT JOIN l USING (group_id)
)
SELECT group_id, kpi_month, CAST(year(kpi_month) AS INTEGER) AS kpi_year, CAST(month(kpi_month) AS INTEGER) AS kpi_month_num FROM k
