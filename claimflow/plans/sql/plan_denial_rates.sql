SELECT insurance_plan, CAST(year(service_date) AS INTEGER) AS year, CAST(month(service_date) AS INTEGER) AS month,
       count(*) AS claims, CAST(sum(is_denied) AS BIGINT) AS denied,
       CAST(round(CAST(CAST(sum(is_denied) * 100.0 / count(*) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS denial_rate_pct,
       sum(billed_amount) AS total_billed, sum(approved_amount) AS total_approved,
       CASE WHEN sum(billed_amount) <> 0 THEN sum(approved_amount) / sum(billed_amount) END AS approved_share
FROM silver
GROUP BY ALL
