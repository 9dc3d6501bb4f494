SELECT claim_id, patient_id, service_date, service_year, service_month, claim_status, is_denied,
       diagnosis_code, procedure_code, billed_amount, approved_amount, patient_responsibility, ingested_at
FROM typed_full
