WITH rows AS (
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
)
SELECT m::DATE AS month, strftime(m::DATE, '%Y-%m') AS month_key,
    CAST(date_diff('month', m::DATE, max_month) + 1 AS INTEGER) AS rank
FROM bounds, unnest(generate_series(min_month, max_month, INTERVAL 1 MONTH)) AS t(m)
WHERE min_month <= max_month
