SELECT 'between:billed_amount' AS rule, v AS violations, n AS total_rows, v = 0 AS passed
FROM (SELECT count(*) FILTER (WHERE billed_amount IS NOT NULL
                              AND (isnan(billed_amount) OR billed_amount < 0 OR billed_amount > 1000000)) AS v,
             count(*) AS n FROM silver)
