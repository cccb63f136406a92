WITH band AS (SELECT * FROM sheet_cells WHERE row BETWEEN 1 AND 70),
c AS (SELECT DISTINCT path, sheet, col FROM band),
isl AS (SELECT path, sheet, col, col - row_number() OVER (PARTITION BY path, sheet ORDER BY col) AS g FROM c),
t AS (SELECT path, sheet, col, CAST(dense_rank() OVER (PARTITION BY path, sheet ORDER BY g) AS INTEGER) AS table_no FROM isl)
SELECT b.path, b.sheet, t.table_no, min(b.col) AS first_col, max(b.col) AS last_col, min(b.row) AS first_row, max(b.row) AS last_row,
    count(*) AS n_cells
FROM band b JOIN t USING (path, sheet, col) GROUP BY ALL
