SELECT 'in_set:claim_status' AS rule, v AS violations, n AS total_rows, v = 0 AS passed
FROM (SELECT count(*) FILTER (WHERE claim_status IS NOT NULL
                              AND claim_status NOT IN ('APPROVED', 'DENIED', 'PENDING', 'ADJUSTED')) AS v,
             count(*) AS n FROM silver)
