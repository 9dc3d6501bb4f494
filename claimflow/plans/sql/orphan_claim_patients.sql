SELECT patient_id, count(*) AS claims, sum(billed_amount) AS total_billed,
       min(service_date) AS first_service_date, max(service_date) AS last_service_date
FROM silver
WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT id FROM patient_records WHERE id IS NOT NULL)
GROUP BY patient_id
