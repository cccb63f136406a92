SELECT path, string_split(path, '/')[-1] AS file_name, string_split(path, '/')[1] AS folder, max(modified) AS modified
FROM sheet_cells GROUP BY path
HAVING NOT (starts_with(string_split(path, '/')[-1], '.') OR starts_with(string_split(path, '/')[-1], '~'))
