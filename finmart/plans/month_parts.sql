SELECT DISTINCT month, strftime(month, '%Y-%m') AS month_key, CAST(year(month) AS INTEGER) AS year,
    CAST(month(month) AS INTEGER) AS month_num, strftime(month, '%b %Y') AS label
FROM (SELECT month FROM ledger_lines UNION SELECT month FROM stat_volumes UNION SELECT month FROM stat_uos) WHERE month IS NOT NULL
