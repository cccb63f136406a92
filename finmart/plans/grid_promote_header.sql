WITH h AS (SELECT path, sheet, col, text AS header FROM sheet_cells WHERE sheet = 'Prod.MH UOS' AND row = 2 AND text IS NOT NULL)
SELECT c.path, c.row, c.col, h.header, c.text, c.num, c.ts
FROM sheet_cells c JOIN h USING (path, sheet, col) WHERE c.sheet = 'Prod.MH UOS' AND c.row > 2
