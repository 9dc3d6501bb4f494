SELECT provider_npi, count(*) AS claims, sum(billed_amount) AS actual_billed, sum(expected) AS expected_billed,
       sum(billed_amount) / sum(expected) AS cost_index
FROM (
    SELECT provider_npi, billed_amount, avg(billed_amount) OVER (PARTITION BY diagnosis_code, procedure_code) AS expected
    FROM silver WHERE provider_npi IS NOT NULL AND NOT isnan(billed_amount)
) GROUP BY provider_npi
