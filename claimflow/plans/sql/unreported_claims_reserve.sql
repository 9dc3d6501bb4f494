, months AS (
    SELECT service_month, date_diff('month', service_month, (SELECT max(as_of_month) FROM claims_development)) AS age
    FROM claims_development GROUP BY service_month
),
cells AS (
    SELECT m.service_month, m.age, k, coalesce(claims, 0) AS claims, coalesce(total_billed, 0) AS billed
    FROM (SELECT *, unnest(range(age + 1)) AS k FROM months) m
    LEFT JOIN claims_development d ON d.service_month = m.service_month AND d.dev_months = m.k
),
factors AS (
    SELECT a.k, CASE WHEN sum(a.claims) = 0 THEN 1 ELSE sum(b.claims) / sum(a.claims) END AS more_claims,
           CASE WHEN sum(a.billed) = 0 THEN 1 ELSE sum(b.billed) / sum(a.billed) END AS more_billed
    FROM cells a JOIN cells b ON a.service_month = b.service_month AND b.k = a.k + 1 GROUP BY a.k
)
SELECT service_month, claims AS reported_claims,
       claims * coalesce((SELECT product(more_claims) FROM factors f WHERE f.k >= c.age), 1) AS ultimate_claims,
       billed AS reported_billed,
       billed * coalesce((SELECT product(more_billed) FROM factors f WHERE f.k >= c.age), 1) AS ultimate_billed
FROM cells c WHERE k = age
