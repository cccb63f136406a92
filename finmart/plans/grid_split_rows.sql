WITH band AS (SELECT * FROM sheet_cells WHERE col BETWEEN 1 AND 10 AND row >= 7),
r AS (SELECT DISTINCT path, sheet, row FROM band),
isl AS (SELECT path, sheet, row, row - row_number() OVER (PARTITION BY path, sheet ORDER BY row) AS g FROM r),
t AS (SELECT path, sheet, row, CAST(dense_rank() OVER (PARTITION BY path, sheet ORDER BY g) AS INTEGER) AS table_no FROM isl)
SELECT b.path, b.sheet, t.table_no, min(b.row) AS first_row, max(b.row) AS last_row, min(b.col) AS first_col, max(b.col) AS last_col,
    count(*) AS n_cells
FROM band b JOIN t USING (path, sheet, row) GROUP BY ALL
