SELECT 'row_count' AS rule, CAST(CASE WHEN n BETWEEN 1000 AND 10000000 THEN 0 ELSE 1 END AS BIGINT) AS violations,
       n AS total_rows, n BETWEEN 1000 AND 10000000 AS passed
FROM (SELECT count(*) AS n FROM silver)
