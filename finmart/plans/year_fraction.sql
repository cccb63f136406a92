SELECT DISTINCT month, last_day(month) AS last_day,
    dayofyear(last_day(month)) / dayofyear(make_date(year(month), 12, 31))::DOUBLE AS year_fraction
FROM ledger_lines
