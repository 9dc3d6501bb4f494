SELECT 'not_null:claim_id' AS rule, count(*) FILTER (WHERE claim_id IS NULL) AS violations, count(*) AS total_rows,
       count(*) FILTER (WHERE claim_id IS NULL) = 0 AS passed
FROM silver
UNION ALL
SELECT 'not_null:service_date', count(*) FILTER (WHERE service_date IS NULL), count(*),
       count(*) FILTER (WHERE service_date IS NULL) = 0
FROM silver
