WITH s AS (SELECT dept_id, month, sum(actual) AS actual FROM ledger_lines GROUP BY ALL),
r AS (SELECT *, round_even(actual, 0) AS rd FROM s)
SELECT dept_id, month, actual,
    CASE WHEN rd < 0 THEN '($' || format('{:,}', CAST(abs(rd) AS BIGINT)) || ')' ELSE '$' || format('{:,}', CAST(abs(rd) AS BIGINT)) END AS formatted
FROM r
