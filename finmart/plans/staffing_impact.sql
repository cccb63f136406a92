WITH p AS (
    SELECT request_id, dept_id, fte_requested AS f, coalesce(std_fte_hours, 2080) AS h, coalesce(std_salary_per_hour, 37.06) AS s,
        coalesce(percent_productive_hours, 0.884423297881127) AS pp, CAST(coalesce(budget_volume, 16500) AS DOUBLE) AS bv,
        coalesce(budget_fte, 32) AS bf, coalesce(reimbursement_per_unit, 370) AS ru, coalesce(reimbursement_share, 0.507) AS rs
    FROM fte_requests
), c AS (SELECT *, CASE WHEN bf <> 0 THEN bv / bf * f END AS sv FROM p)
SELECT request_id, dept_id, f * h * pp AS hours_needed, sv AS standard_volume, sv - bv AS volume_impact,
    (f - bf) * h * s AS salary_impact, (sv - bv) * ru * rs AS reimbursement, (sv - bv) * ru * rs - (f - bf) * h * s AS net_impact
FROM c
