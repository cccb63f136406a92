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
), bounds AS (
    SELECT min(lo) AS min_month, min(hi) AS max_month FROM (
        SELECT min(month) AS lo, max(month) AS hi FROM stat_volumes
        UNION ALL SELECT min(month), max(month) FROM monthly
        UNION ALL SELECT min(month), max(month) FROM ledger_lines
    )
), spine AS (
    SELECT m::DATE AS month FROM bounds, unnest(generate_series(min_month, max_month, INTERVAL 1 MONTH)) AS t(m)
    WHERE min_month <= max_month
), gh AS (
    SELECT m.group_id, h.month, sum(reg_hrs) AS reg_hrs, sum(overtime_hrs) AS overtime_hrs, sum(prod_hrs) AS prod_hrs,
        sum(nonprod_hrs) AS nonprod_hrs, sum(total_hrs) AS total_hrs, sum(total_fte) AS total_fte
    FROM monthly h JOIN members m ON h.dept_id = m.dept_id GROUP BY ALL
), w AS (
    SELECT 'volume' AS kind, dept_id, month, CAST(volume AS DOUBLE) AS volume, unit FROM stat_volumes
    UNION ALL SELECT 'uos', dept_id, month, volume, unit FROM stat_uos
), gw AS (
    SELECT m.group_id, w.kind, w.month, sum(w.volume) AS v FROM w JOIN members m ON w.dept_id = m.dept_id GROUP BY ALL
), kw AS (
    SELECT m.group_id, max(CASE WHEN kind = 'uos' THEN month END) AS w_uos, max(CASE WHEN kind = 'volume' THEN month END) AS w_vol,
        count(*) FILTER (WHERE kind = 'uos') > 0 AS has_uos_rows
    FROM w JOIN members m ON w.dept_id = m.dept_id GROUP BY 1
), kl AS (SELECT m.group_id, max(month) AS l_month FROM ledger_lines x JOIN members m ON x.dept_id = m.dept_id GROUP BY 1),
k AS (
    SELECT g.group_id, CASE WHEN kl.l_month IS NULL THEN NULL
        WHEN coalesce(kw.w_uos, kw.w_vol) IS NULL THEN DATE '2024-12-01'
        ELSE least(coalesce(kw.w_uos, kw.w_vol), kl.l_month) END AS kpi_month
    FROM grps g LEFT JOIN kw USING (group_id) LEFT JOIN kl USING (group_id)
), nmem AS (SELECT group_id, count(DISTINCT dept_id) AS n_members FROM members GROUP BY 1),
bsum AS (
    SELECT m.group_id, sum(budget_fte) AS budget_fte, sum(budget_prod_hrs) AS budget_prod_hrs,
        sum(budget_volume) AS budget_volume, sum(budget_uos) AS budget_uos,
        sum(budget_prod_hrs_per_uos) AS sum_goal, sum(hourly_rate) AS sum_rate
    FROM dept_budgets x JOIN members m ON x.dept_id = m.dept_id GROUP BY 1
), uos_g AS (SELECT DISTINCT m.group_id FROM stat_uos x JOIN members m ON x.dept_id = m.dept_id),
bj AS (
    SELECT g.group_id, coalesce(nmem.n_members, 0) AS n_members, coalesce(budget_fte, 0) AS budget_fte,
        coalesce(budget_prod_hrs, 0) AS budget_prod_hrs, CAST(coalesce(budget_volume, 0) AS BIGINT) AS budget_volume,
        coalesce(budget_uos, 0) AS budget_uos, uos_g.group_id IS NOT NULL AS has_uos,
        coalesce(sum_goal, 0) AS sum_goal, coalesce(sum_rate, 0) AS sum_rate
    FROM grps g LEFT JOIN nmem USING (group_id) LEFT JOIN bsum USING (group_id) LEFT JOIN uos_g USING (group_id)
), roll AS (
    SELECT *, CASE WHEN n_members = 1 THEN sum_goal WHEN budget_uos > 0 THEN budget_prod_hrs / budget_uos
        WHEN NOT has_uos AND budget_volume > 0 THEN budget_prod_hrs / budget_volume ELSE 0 END AS goal
    FROM bj
), contr AS (
    SELECT g.group_id, coalesce(c.cur, 0) AS contracted_hours,
        coalesce(c.cur, 0) / (2080 * (dayofyear(DATE '2024-11-30') / 366.0)) AS contracted_fte,
        coalesce(c.pri, 0) AS prior_year_contracted_hours, coalesce(c.pri, 0) / 2088.0 AS prior_year_contracted_fte
    FROM grps g LEFT JOIN (
        SELECT m.group_id, sum(CASE WHEN year = 2024 THEN hrs END) AS cur, sum(CASE WHEN year = 2023 THEN hrs END) AS pri
        FROM contract_hours x JOIN members m ON x.dept_id = m.dept_id GROUP BY 1) c USING (group_id)
), ph AS (
    SELECT r.group_id, s.month, r.budget_volume / 12.0 AS month_budget_volume,
        r.budget_volume * month(s.month) / 12.0 AS ytd_budget_volume,
        CASE WHEN k.kpi_month IS NOT NULL THEN (CASE WHEN r.has_uos THEN r.budget_uos ELSE r.budget_volume END) * month(k.kpi_month) / 12.0 END AS kpi_budget_volume
    FROM roll r JOIN k USING (group_id) CROSS JOIN spine s
)
SELECT group_id, month, month_budget_volume, ytd_budget_volume, kpi_budget_volume FROM ph
