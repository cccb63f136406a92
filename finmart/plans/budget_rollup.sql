WITH RECURSIVE e AS (
    SELECT DISTINCT parent, child FROM dept_groups WHERE parent IS NOT NULL AND child IS NOT NULL
), reach(group_id, node, depth) AS (
    SELECT parent, child, 1 FROM e
    UNION ALL
    SELECT r.group_id, e.child, r.depth + 1 FROM reach r JOIN e ON r.node = e.parent WHERE r.depth < 64
), members AS (
    SELECT group_id, node AS dept_id, CAST(min(depth) AS INTEGER) AS depth
    FROM reach WHERE node NOT IN (SELECT parent FROM e) GROUP BY group_id, node
), grps AS (SELECT DISTINCT parent AS group_id FROM e), n AS (SELECT group_id, count(DISTINCT dept_id) AS n_members FROM members GROUP BY 1),
b AS (
    SELECT m.group_id, sum(budget_fte) AS budget_fte, sum(budget_prod_hrs) AS budget_prod_hrs,
        sum(budget_volume) AS budget_volume, sum(budget_uos) AS budget_uos,
        sum(budget_prod_hrs_per_uos) AS sum_goal, sum(hourly_rate) AS sum_rate
    FROM dept_budgets x JOIN members m ON x.dept_id = m.dept_id GROUP BY 1
), u AS (SELECT DISTINCT m.group_id FROM stat_uos x JOIN members m ON x.dept_id = m.dept_id),
j AS (
    SELECT g.group_id, coalesce(n.n_members, 0) AS n_members, coalesce(budget_fte, 0) AS budget_fte,
        coalesce(budget_prod_hrs, 0) AS budget_prod_hrs, CAST(coalesce(budget_volume, 0) AS BIGINT) AS budget_volume,
        coalesce(budget_uos, 0) AS budget_uos, u.group_id IS NOT NULL AS has_uos,
        coalesce(sum_goal, 0) AS sum_goal, coalesce(sum_rate, 0) AS sum_rate
    FROM grps g LEFT JOIN n USING (group_id) LEFT JOIN b USING (group_id) LEFT JOIN u USING (group_id)
)
SELECT group_id, n_members, budget_fte, budget_prod_hrs, budget_volume, budget_uos, has_uos,
    CASE WHEN n_members = 1 THEN sum_rate ELSE sum_rate / nullif(n_members, 0) END AS hourly_rate,
    CASE WHEN n_members = 1 THEN sum_goal
        WHEN budget_uos > 0 THEN budget_prod_hrs / budget_uos
        WHEN NOT has_uos AND budget_volume > 0 THEN budget_prod_hrs / budget_volume
        ELSE 0 END AS budget_prod_hrs_per_uos
FROM j
