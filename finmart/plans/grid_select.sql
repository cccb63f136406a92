SELECT path, sheet, row, col, text, num, ts FROM sheet_cells
WHERE col BETWEEN 1 AND 4 OR col = 7 OR col BETWEEN 13 AND 14 OR col = 28
