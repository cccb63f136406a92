SELECT DISTINCT year, CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 2080 ELSE 2088 END AS fte_hours
FROM contract_hours WHERE year IS NOT NULL
