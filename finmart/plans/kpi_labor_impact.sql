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
), cells AS (
    SELECT m.group_id, l.month, l.ledger_acct, CASE WHEN spend_category = '' THEN revenue_category ELSE spend_category END AS category,
        sum(actual) AS actual, sum(budget) AS budget, sum(actual_ytd) AS actual_ytd, sum(budget_ytd) AS budget_ytd
    FROM ledger_lines l JOIN members m ON l.dept_id = m.dept_id
    GROUP BY ALL
), lay AS (SELECT *, array_to_string(path, '|') AS hier FROM stmt_layout), wild AS (
    SELECT c.group_id, c.month, r.pos, c.category, r.hier || '|' || r.account || '-' || c.category AS hier,
        CASE WHEN c.category = '' THEN '(Blank)' ELSE c.category END AS label,
        sum(r.sign * c.actual) AS actual, sum(r.sign * c.budget) AS budget,
        sum(r.sign * c.actual_ytd) AS actual_ytd, sum(r.sign * c.budget_ytd) AS budget_ytd
    FROM cells c JOIN lay r ON r.kind = 'wildcard' AND c.ledger_acct = r.account AND c.category IS NOT NULL
    GROUP BY ALL
), leaves AS (
    SELECT c.group_id, c.month, r.pos, r.hier, r.label,
        sum(r.sign * c.actual) AS actual, sum(r.sign * c.budget) AS budget,
        sum(r.sign * c.actual_ytd) AS actual_ytd, sum(r.sign * c.budget_ytd) AS budget_ytd
    FROM cells c JOIN lay r ON c.ledger_acct = r.account
        AND (r.kind = 'account' OR (r.kind = 'category' AND c.category = r.category))
    GROUP BY ALL
), lines AS (
    SELECT group_id, month, pos, hier, actual, budget, actual_ytd, budget_ytd FROM leaves
    UNION ALL SELECT group_id, month, pos, hier, actual, budget, actual_ytd, budget_ytd FROM wild
), blocks AS (SELECT DISTINCT group_id, month FROM cells),
terms AS (SELECT pos AS t_pos, label AS t_label, hier AS t_hier, unnest(terms) AS t FROM lay WHERE kind = 'total'),
totals AS (
    SELECT b.group_id, b.month, tl.pos, tl.label, tl.hier,
        coalesce(sum(t.t.sign * l.actual), 0) AS actual, coalesce(sum(t.t.sign * l.budget), 0) AS budget,
        coalesce(sum(t.t.sign * l.actual_ytd), 0) AS actual_ytd, coalesce(sum(t.t.sign * l.budget_ytd), 0) AS budget_ytd
    FROM blocks b CROSS JOIN (SELECT pos, label, hier FROM lay WHERE kind = 'total') tl
    LEFT JOIN terms t ON t.t_pos = tl.pos
    LEFT JOIN lines l ON l.group_id = b.group_id AND l.month = b.month AND l.pos < tl.pos AND starts_with(l.hier, t.t.prefix)
    GROUP BY ALL
), all_rows AS (
    SELECT b.group_id, b.month, r.pos, 0 AS rnk, 'header' AS kind, r.hier, r.label,
        0::DECIMAL(38,2) AS actual, 0::DECIMAL(38,2) AS budget, 0::DECIMAL(38,2) AS actual_ytd, 0::DECIMAL(38,2) AS budget_ytd
    FROM blocks b CROSS JOIN lay r WHERE r.kind IN ('section', 'wildcard')
    UNION ALL SELECT group_id, month, pos, 0, 'line', hier, label, actual, budget, actual_ytd, budget_ytd FROM leaves
    UNION ALL SELECT group_id, month, pos,
        row_number() OVER (PARTITION BY group_id, month, pos ORDER BY category COLLATE "C"), 'line', hier, label,
        actual, budget, actual_ytd, budget_ytd FROM wild
    UNION ALL SELECT group_id, month, pos, 0, 'total', hier, label, actual, budget, actual_ytd, budget_ytd FROM totals
), stmt AS (
SELECT group_id, month, CAST(row_number() OVER (PARTITION BY group_id, month ORDER BY pos, rnk) AS INTEGER) AS line_no,
    kind, hier, label, actual, budget, actual_ytd, budget_ytd
FROM all_rows), kk AS (SELECT * FROM k WHERE kpi_month IS NOT NULL),
meas AS (
    SELECT kk.group_id, kk.kpi_month,
        coalesce(sum(s.actual_ytd) FILTER (WHERE starts_with(s.hier, 'Operating Revenue|Patient Service Revenue') OR starts_with(s.hier, 'Operating Revenue|Other Operating Revenue')), 0)::DECIMAL(38,2) AS rev_ytd,
        coalesce(sum(s.budget_ytd) FILTER (WHERE starts_with(s.hier, 'Operating Revenue|Patient Service Revenue') OR starts_with(s.hier, 'Operating Revenue|Other Operating Revenue')), 0)::DECIMAL(38,2) AS rev_budget_ytd,
        coalesce(sum(s.actual_ytd) FILTER (WHERE s.kind = 'total' AND s.hier = 'Total Operating Expenses'), 0)::DECIMAL(38,2) AS exp_ytd,
        coalesce(sum(s.budget_ytd) FILTER (WHERE s.kind = 'total' AND s.hier = 'Total Operating Expenses'), 0)::DECIMAL(38,2) AS exp_budget_ytd,
        coalesce(sum(s.actual_ytd) FILTER (WHERE starts_with(s.hier, 'Operating Expenses|Salaries and Wages')), 0)::DECIMAL(38,2) AS sal_ytd
    FROM kk LEFT JOIN stmt s ON s.group_id = kk.group_id AND s.month = kk.kpi_month GROUP BY ALL
), den AS (
    SELECT k.group_id, k.kpi_month, coalesce(kw.has_uos_rows, false) AS has_uos,
        coalesce((SELECT sum(v) FROM gw WHERE gw.group_id = k.group_id
            AND gw.kind = CASE WHEN coalesce(kw.has_uos_rows, false) THEN 'uos' ELSE 'volume' END
            AND gw.month BETWEEN date_trunc('year', k.kpi_month) AND k.kpi_month), 0) AS kpi_volume
    FROM k LEFT JOIN kw USING (group_id) WHERE k.kpi_month IS NOT NULL
), kh AS (
    SELECT kk.group_id, coalesce(sum(gh.prod_hrs), 0) AS emp_prod, coalesce(sum(gh.total_hrs), 0) AS emp_total
    FROM kk LEFT JOIN gh ON gh.group_id = kk.group_id AND gh.month BETWEEN date_trunc('year', kk.kpi_month) AND kk.kpi_month
    GROUP BY 1
), inp AS (
    SELECT kk.group_id, den.kpi_volume AS V, meas.rev_ytd::DOUBLE AS REV, meas.rev_budget_ytd::DOUBLE AS RB,
        meas.exp_ytd::DOUBLE AS EXP, meas.exp_budget_ytd::DOUBLE AS EB, meas.sal_ytd::DOUBLE AS SAL,
        (CASE WHEN r.has_uos THEN r.budget_uos ELSE r.budget_volume END) * month(kk.kpi_month) / 12.0 AS BV,
        r.goal AS T, c.contracted_hours AS C, kh.emp_prod + c.contracted_hours AS HP, kh.emp_total + c.contracted_hours AS HT
    FROM kk JOIN den USING (group_id) JOIN meas USING (group_id) JOIN roll r USING (group_id)
        JOIN contr c USING (group_id) JOIN kh USING (group_id)
), ue AS (
    SELECT group_id,
        CASE WHEN V > 0 THEN REV / V ELSE 0 END AS rpv, CASE WHEN V > 0 THEN EXP / V ELSE 0 END AS epv,
        BV <> 0 AND RB <> 0 AND EB <> 0 AS ok, RB / nullif(BV, 0) AS tr, EB / nullif(BV, 0) AS te,
        CASE WHEN V > 0 THEN HP / V ELSE 0 END AS hpv, T, HP, HT, V, SAL
    FROM inp
)
SELECT group_id, CASE WHEN HT <> 0 THEN SAL / HT END AS hourly_rate,
    CASE WHEN HT <> 0 THEN (CASE WHEN HP <> 0 THEN (T - hpv) * V / (2080 * (HP / HT)) END) ELSE 0 END AS fte_variance,
    CASE WHEN HT <> 0 THEN (T - hpv) * V * (SAL / HT) ELSE 0 END AS fte_variance_dollars
FROM ue
