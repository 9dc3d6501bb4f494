, b AS (SELECT * FROM typed_full WHERE resource_type = 'Claim')
SELECT 'null_claim_ids' AS check_name, count(*) FILTER (WHERE claim_id IS NULL) AS violations,
       count(*) FILTER (WHERE claim_id IS NULL) = 0 AS passed FROM b
UNION ALL
SELECT 'null_service_dates', count(*) FILTER (WHERE service_date IS NULL),
       count(*) FILTER (WHERE service_date IS NULL) = 0 FROM b
UNION ALL
SELECT 'negative_amounts', count(*) FILTER (WHERE billed_amount <= 0 AND NOT isnan(billed_amount)),
       count(*) FILTER (WHERE billed_amount <= 0 AND NOT isnan(billed_amount)) = 0 FROM b
