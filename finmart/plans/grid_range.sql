SELECT path, sheet, row, col, text, num, ts FROM sheet_cells WHERE row BETWEEN 1 AND 4 AND col BETWEEN 1 AND 7
