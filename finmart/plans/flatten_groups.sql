WITH RECURSIVE e AS (
    SELECT DISTINCT parent, child FROM dept_groups WHERE parent IS NOT NULL AND child IS NOT NULL
), reach(group_id, node, depth) AS (
    SELECT parent, child, 1 FROM e
    UNION ALL
    SELECT r.group_id, e.child, r.depth + 1 FROM reach r JOIN e ON r.node = e.parent WHERE r.depth < 64
), members AS (
    SELECT group_id, node AS dept_id, CAST(min(depth) AS INTEGER) AS depth
    FROM reach WHERE node NOT IN (SELECT parent FROM e) GROUP BY group_id, node
), grps AS (SELECT DISTINCT parent AS group_id FROM e)
SELECT group_id, dept_id, depth FROM members
