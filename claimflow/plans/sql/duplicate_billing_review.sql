SELECT patient_id, procedure_code, service_date, count(*) AS claims, list_sort(list(claim_id)) AS claim_ids,
       count(DISTINCT provider_npi) AS providers, CAST(sum(is_denied) AS BIGINT) AS denied,
       sum(billed_amount) AS total_billed, sum(billed_amount) - max(billed_amount) AS excess_billed
FROM silver WHERE patient_id IS NOT NULL AND procedure_code IS NOT NULL
GROUP BY patient_id, procedure_code, service_date
HAVING count(*) > 1
