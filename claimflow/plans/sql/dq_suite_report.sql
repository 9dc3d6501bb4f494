, layers AS (
    SELECT 'bronze' AS layer, claim_id, service_date, billed_amount, diagnosis_code, claim_status
    FROM typed_full WHERE resource_type = 'Claim'
    UNION ALL
    SELECT 'silver', claim_id, service_date, billed_amount, diagnosis_code, claim_status FROM silver
), c AS (
    SELECT layer, count(*) AS n,
           count(*) FILTER (WHERE claim_id IS NULL) AS v1,
           count(*) FILTER (WHERE service_date IS NULL) AS v2,
           count(*) FILTER (WHERE billed_amount IS NOT NULL
                            AND (isnan(billed_amount) OR billed_amount < 0 OR billed_amount > 1000000)) AS v3,
           count(*) FILTER (WHERE diagnosis_code IS NOT NULL
                            AND NOT regexp_full_match(diagnosis_code, '[A-Z][0-9]{2,3}(\.[0-9]{1,4})?')) AS v4,
           count(*) FILTER (WHERE claim_status IS NOT NULL
                            AND claim_status NOT IN ('APPROVED', 'DENIED', 'PENDING', 'ADJUSTED')) AS v5
    FROM layers GROUP BY layer
), r AS (
    SELECT layer, 'not_null:claim_id' AS rule, v1 AS violations, n FROM c
    UNION ALL SELECT layer, 'not_null:service_date', v2, n FROM c
    UNION ALL SELECT layer, 'between:billed_amount', v3, n FROM c
    UNION ALL SELECT layer, 'regex:diagnosis_code', v4, n FROM c
    UNION ALL SELECT layer, 'in_set:claim_status', v5, n FROM c
    UNION ALL SELECT layer, 'row_count', CAST(CASE WHEN n BETWEEN 1000 AND 10000000 THEN 0 ELSE 1 END AS BIGINT), n FROM c
)
SELECT layer, rule, violations, n AS total_rows, violations = 0 AS passed FROM r
