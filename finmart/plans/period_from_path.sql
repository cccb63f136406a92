SELECT DISTINCT path,
    regexp_extract(path, '(?i)PP#([0-9]+) ([0-9]+) ', 2) || '-' || lpad(regexp_extract(path, '(?i)PP#([0-9]+) ([0-9]+) ', 1), CAST(greatest(2, length(regexp_extract(path, '(?i)PP#([0-9]+) ([0-9]+) ', 1))) AS INTEGER), '0') AS pay_period,
    CAST(regexp_extract(path, '(?i)PP#([0-9]+) ([0-9]+) ', 2) AS INTEGER) AS year,
    CAST(regexp_extract(path, '(?i)PP#([0-9]+) ([0-9]+) ', 1) AS INTEGER) AS period_no
FROM sheet_cells WHERE regexp_matches(path, '(?i)PP#[0-9]+ [0-9]+ ')
