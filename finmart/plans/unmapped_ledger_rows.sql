WITH l AS (SELECT *, CASE WHEN spend_category = '' THEN revenue_category ELSE spend_category END AS category FROM ledger_lines)
SELECT * FROM l WHERE NOT EXISTS (
    SELECT 1 FROM stmt_layout r WHERE r.account = l.ledger_acct AND (
        r.kind = 'account' OR (r.kind = 'category' AND r.category = l.category)
        OR (r.kind = 'wildcard' AND l.category IS NOT NULL)))
