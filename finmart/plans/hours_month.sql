WITH RECURSIVE e AS (
    SELECT DISTINCT parent, child FROM dept_groups WHERE parent IS NOT NULL AND child IS NOT NULL
), reach(group_id, node, depth) AS (
    SELECT parent, child, 1 FROM e
    UNION ALL
    SELECT r.group_id, e.child, r.depth + 1 FROM reach r JOIN e ON r.node = e.parent WHERE r.depth < 64
), members AS (
    SELECT group_id, node AS dept_id, CAST(min(depth) AS INTEGER) AS depth
    FROM reach WHERE node NOT IN (SELECT parent FROM e) GROUP BY group_id, node
), grps AS (SELECT DISTINCT parent AS group_id FROM e), rows AS (
    SELECT *, coalesce(start_date, CASE WHEN regexp_matches(pay_period, '^[0-9]{4}-[0-9]{2}$') AND CAST(substr(pay_period, 1, 4) AS INTEGER) >= 1 THEN
    (SELECT CASE WHEN n BETWEEN 1 AND cnt THEN first + 14 * (n - 1) END FROM (
        SELECT first, CAST(floor(((make_date(y, 12, 31) - first) - 13) / 14.0) AS INTEGER) + 1 AS cnt, n FROM (
            SELECT DATE '2022-12-17' + CAST(14 * ceil(((make_date(y, 1, 1) - 20) - DATE '2022-12-17') / 14.0) AS INTEGER) AS first, y, n
            FROM (SELECT CAST(substr(pay_period, 1, 4) AS INTEGER) AS y, CAST(substr(pay_period, 6, 2) AS INTEGER) AS n)
        )
    )) END) AS p_start FROM pay_period_hours
), spread AS (
    SELECT r.*, m::DATE AS month,
        (least(p_start + 13, last_day(m::DATE)) - greatest(p_start, m::DATE)) + 1 AS d
    FROM rows r, unnest(generate_series(date_trunc('month', p_start), date_trunc('month', p_start + 13), INTERVAL 1 MONTH)) AS t(m)
    WHERE p_start IS NOT NULL
), monthly AS (
    SELECT dept_id, month, max(dept_name) AS dept_name,
        sum(reg_hrs * d) / 14.0 AS reg_hrs, sum(overtime_hrs * d) / 14.0 AS overtime_hrs,
        sum(prod_hrs * d) / 14.0 AS prod_hrs, sum(nonprod_hrs * d) / 14.0 AS nonprod_hrs,
        sum(total_hrs * d) / 14.0 AS total_hrs, sum(total_fte * d) / day(last_day(month)) AS total_fte
    FROM spread GROUP BY dept_id, month
)
SELECT m.group_id, sum(reg_hrs) AS reg_hrs, sum(overtime_hrs) AS overtime_hrs, sum(prod_hrs) AS prod_hrs,
    sum(nonprod_hrs) AS nonprod_hrs, sum(total_hrs) AS total_hrs, sum(total_fte) AS total_fte
FROM monthly h JOIN members m ON h.dept_id = m.dept_id WHERE h.month = DATE '2024-06-01' GROUP BY ALL
