SELECT service_year, patient_id, total_billed, claims, rank
FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY service_year ORDER BY total_billed DESC) AS INTEGER) AS rank
    FROM (
        SELECT service_year, patient_id, sum(billed_amount) AS total_billed, count(*) AS claims
        FROM silver WHERE patient_id IS NOT NULL AND NOT isnan(billed_amount)
        GROUP BY ALL
    )
) WHERE rank <= 100
