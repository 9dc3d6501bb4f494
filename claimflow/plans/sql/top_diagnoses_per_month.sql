SELECT year, month, diagnosis_code, claim_count, rank, total_billed FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY year, month ORDER BY claim_count DESC) AS INTEGER) AS rank
    FROM (
        SELECT CAST(year(service_date) AS INTEGER) AS year, CAST(month(service_date) AS INTEGER) AS month,
               diagnosis_code, count(*) AS claim_count, sum(billed_amount) AS total_billed
        FROM silver WHERE diagnosis_code IS NOT NULL GROUP BY ALL
    )
) WHERE rank <= 5
