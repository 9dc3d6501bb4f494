SELECT patient_id, count(*) AS claims, min(service_date) AS first_service_date, max(service_date) AS last_service_date,
       count(DISTINCT provider_npi) AS providers, sum(billed_amount) AS total_billed,
       sum(approved_amount) AS total_approved, CAST(sum(is_denied) AS BIGINT) AS denied_claims
FROM silver
GROUP BY patient_id
