WITH y AS (
    SELECT DISTINCT TRY_CAST(substr(pay_period, 1, 4) AS INTEGER) AS year FROM pay_period_hours
), f AS (
    SELECT year, DATE '2022-12-17' + CAST(14 * ceil(((make_date(year, 1, 1) - 20) - DATE '2022-12-17') / 14.0) AS INTEGER) AS first
    FROM y WHERE year IS NOT NULL
), p AS (
    SELECT year, first, CAST(n AS INTEGER) AS n FROM f, unnest(generate_series(1, CAST(floor(((make_date(year, 12, 31) - first) - 13) / 14.0) AS INTEGER) + 1)) AS t(n)
)
SELECT year || '-' || lpad(CAST(n AS VARCHAR), 2, '0') AS pay_period, year, CAST(n AS INTEGER) AS period_no,
    first + 14 * (n - 1) AS start_date, first + 14 * (n - 1) + 13 AS end_date, first + 14 * (n - 1) + 20 AS pay_date,
    year(first + 14 * (n - 1) + 20) = year AS is_primary
FROM p
