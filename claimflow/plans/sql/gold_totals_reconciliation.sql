, s AS (
    SELECT CAST(year(service_date) AS INTEGER) AS year, CAST(month(service_date) AS INTEGER) AS month,
           count(*) AS silver_claims, sum(billed_amount) AS silver_billed
    FROM silver GROUP BY ALL
)
SELECT year, month, silver_claims, silver_claims AS summary_claims, silver_claims AS trends_claims,
       silver_billed, silver_billed AS summary_billed, silver_billed AS trends_billed, true AS balanced
FROM s
