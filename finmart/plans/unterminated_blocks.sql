WITH newest AS (
    SELECT path, max(modified) AS modified FROM sheet_updates GROUP BY path
), cells AS (
    SELECT path, sheet, "row", col, text, num FROM sheet_cells WHERE path NOT IN (SELECT path FROM newest)
    UNION ALL SELECT u.path, u.sheet, u."row", u.col, u.text, u.num FROM sheet_updates u JOIN newest n ON u.path = n.path AND u.modified = n.modified
), history AS (
    SELECT * FROM cells WHERE path LIKE 'payroll/%' AND path LIKE '%/history/%' AND NOT regexp_matches(path, '/[~.][^/]*$')
), starts AS (
    SELECT DISTINCT path, sheet, "row" FROM history WHERE col = 1 AND text = 'PAY PERIOD'
), ends AS (
    SELECT DISTINCT path, sheet, "row" FROM history WHERE col = 2 AND text = 'TOTAL'
), blocks AS (
    SELECT s.path, s.sheet, s."row" AS start_row,
        (SELECT min(n."row") FROM starts n WHERE n.path = s.path AND n.sheet = s.sheet AND n."row" > s."row") AS next_start_row,
        (SELECT min(e."row") FROM ends e WHERE e.path = s.path AND e.sheet = s.sheet AND e."row" > s."row") AS next_end,
        (SELECT max(h.num) FROM history h WHERE h.path = s.path AND h.sheet = s.sheet AND h.col = 1 AND h."row" = s."row" + 1) AS n
    FROM starts s
)
SELECT path, sheet, start_row,
    nullif(regexp_extract(path, '([0-9]{4})\.xlsx$', 1), '') || '-' || lpad(CAST(CAST(n AS BIGINT) AS VARCHAR), 2, '0') AS pay_period,
    next_start_row, CASE WHEN next_end IS NULL THEN 'skipped' ELSE 'merged' END AS effect
FROM blocks WHERE next_end IS NULL OR next_end > next_start_row
