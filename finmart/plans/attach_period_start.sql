WITH h AS (SELECT *, CASE WHEN regexp_matches(pay_period, '^[0-9]{4}-[0-9]{2}$') AND CAST(substr(pay_period, 1, 4) AS INTEGER) >= 1 THEN
    (SELECT CASE WHEN n BETWEEN 1 AND cnt THEN first + 14 * (n - 1) END FROM (
        SELECT first, CAST(floor(((make_date(y, 12, 31) - first) - 13) / 14.0) AS INTEGER) + 1 AS cnt, n FROM (
            SELECT DATE '2022-12-17' + CAST(14 * ceil(((make_date(y, 1, 1) - 20) - DATE '2022-12-17') / 14.0) AS INTEGER) AS first, y, n
            FROM (SELECT CAST(substr(pay_period, 1, 4) AS INTEGER) AS y, CAST(substr(pay_period, 6, 2) AS INTEGER) AS n)
        )
    )) END AS cal FROM pay_period_hours)
SELECT pay_period, cal AS calendar_start, count(*) AS n_rows, count(*) FILTER (WHERE start_date IS NULL) AS n_start_null,
    count(*) FILTER (WHERE start_date IS NOT NULL AND (cal IS NULL OR start_date <> cal)) AS n_start_differs
FROM h GROUP BY ALL
