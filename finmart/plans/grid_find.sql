SELECT path, sheet, arg_min(row, col * 10000000 + row) AS row, min(col) AS col FROM sheet_cells
WHERE text = 'Department Number' AND row >= 3 AND col >= 1 GROUP BY path, sheet
