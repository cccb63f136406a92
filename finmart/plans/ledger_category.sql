SELECT spend_category, revenue_category, any_value(CASE WHEN spend_category = '' THEN revenue_category ELSE spend_category END) AS category, count(*) AS n_rows
FROM ledger_lines GROUP BY spend_category, revenue_category
